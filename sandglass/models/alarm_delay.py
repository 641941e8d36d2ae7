"""Alarm delivery delay model.

Delays range from milliseconds to many minutes, and their causes are multiplicative: no permission
for exact alarms, a device asleep at night, a slow device. The log of the delay is therefore modelled
as a sum of effects, fitted sequentially. Each effect is the mean residual left by the previous ones,
shrunk towards zero for groups with few alarms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.functions.alarms import REFRESH_PERIOD_MS
from sandglass.functions.clock import extract_hour
from sandglass.functions.zones import parse_iana_zone, to_wall_clock
from sandglass.sources.scratch import materialize

# Factors in fitting order, each with its prior count: the number of alarms at which its effect is shrunk by half.
FACTORS = {"platform": 0.5, "local_hour": 10.0, "device_id": 3.0}


def with_factors(deliveries: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each alarm's ``seq``, ``fire_ms``, ``delay_ms`` and factor columns. Unknown factors are null."""
    return deliveries.join(devices, "device_id", "left").select(
        "seq",
        "fire_ms",
        "delay_ms",
        F.concat_ws("/", "api_level", "exact_allowed").alias("platform"),
        extract_hour(
            to_wall_clock(F.col("fire_ms"), parse_iana_zone("zone_name"))
        ).alias("local_hour"),
        "device_id",
    )


def predict(alarms: DataFrame, cutoff_ms: int) -> DataFrame:
    """Train on alarms delivered before the cutoff and add ``predicted_ms`` to those that fire at or after it."""
    alarms = materialize(alarms, "alarms")
    train_df = alarms.filter(F.col("fire_ms") + F.col("delay_ms") < cutoff_ms)
    baseline = train_df.agg(F.avg(F.log1p("delay_ms"))).first()[0] or 0.0
    train_df = train_df.withColumn("estimate", F.lit(baseline))
    test_df = alarms.filter(F.col("fire_ms") >= cutoff_ms).withColumn(
        "estimate", F.lit(baseline)
    )
    for factor, prior_count in FACTORS.items():
        residual_sum = F.sum(F.log1p("delay_ms") - F.col("estimate"))
        effects = train_df.groupBy(factor).agg(
            (residual_sum / (F.count("*") + prior_count)).alias("effect")
        )
        effects = materialize(effects, "effects")
        train_df = _apply_factor_effect(train_df, effects, factor)
        test_df = _apply_factor_effect(test_df, effects, factor)
    predicted_ms = F.least(
        F.greatest(F.expm1("estimate"), F.lit(0.0)), F.lit(REFRESH_PERIOD_MS)
    )
    return test_df.select(
        "seq", "fire_ms", "delay_ms", predicted_ms.alias("predicted_ms")
    )


def _apply_factor_effect(
    alarms: DataFrame, effects: DataFrame, factor: str
) -> DataFrame:
    joined = alarms.join(effects, factor, "left")
    return joined.withColumn(
        "estimate", F.col("estimate") + F.zeroifnull("effect")
    ).drop("effect")
