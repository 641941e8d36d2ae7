"""Change feed readers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandglass.functions.display import NO_LABEL
from sandglass.operators.changes import to_change_log, build_full_log
from sandglass.sources.inputs import read_table, read_tables


def read_change_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the upserts and deletes in ``deadline_changes``, including their device and arrival time."""
    return to_change_log(read_table(spark, input_dir, "deadline_changes"))


def read_full_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the initial ``deadlines`` snapshot followed by the upserts and deletes in ``deadline_changes``."""
    return build_full_log(
        *read_tables(spark, input_dir, "deadlines", "deadline_changes")
    )


def read_log_without_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the full log without scanning labels, which Spark cannot prune from a snapshot aggregation itself."""
    return read_full_log(spark, input_dir).withColumn("label", F.lit(NO_LABEL))
