"""Read input tables from ``<folder>/<name>.parquet`` using their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sandglass.sources.outputs import OutputFolder
from sandglass.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table. A published table of the same name takes precedence, so jobs can be chained."""
    output = OutputFolder(spark, folder)
    manifest = output.manifest()
    paths = (
        output.locate(name, manifest)
        if name in manifest.folders
        else [table_path(folder, name)]
    )
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the schema of an input table."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<struct<{SCHEMAS[name]}>>)) LIMIT 0"
    )


def feed_pattern(folder: str, name: str) -> str:
    """Return a feed's path as a glob. Streaming needs a directory or a glob, and only a glob matches a single file."""
    return table_path(folder, "{" + name + "}")


def read_feed(
    spark: SparkSession, name: str, pattern: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a stream of the Parquet files matching a glob pattern, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(pattern)
