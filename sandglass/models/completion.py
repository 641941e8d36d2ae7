"""Model of the probability that a deadline expires before it is edited or deleted.

A save completes if its lead time is shorter than the time until the id's next change, so the model is
a logistic regression on lead time and the id's past change frequency. For a deadline that is already
running, the remaining time replaces the lead time, and the elapsed time is an additional feature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandglass.functions.alarms import fires_before_next_change
from sandglass.functions.clock import HOUR_MS, MINUTE_MS, ceil_to_tick
from sandglass.operators.changes import build_id_timeline
from sandglass.operators.expiries import arms_alarm, with_fire_ms
from sandglass.operators.timeline import first_after, last_before, sum_before

FEATURES = (
    "log_lead",
    "log_lead_squared",
    "usual_slack",
    "last_slack",
    "completion_odds",
    "log_history",
    "is_new",
)
RUNNING_FEATURES = (*FEATURES, "log_age", "log_stretch", "is_stored", "stored_log_lead")

RIDGE = 1e-4

# Training stops when the relative improvement in loss falls below this value, regardless of iteration count.
TOLERANCE = 1e-6

# Number of landmark times, spread across the log, at which the table is sampled to train the running-deadline model.
LANDMARKS = 32


def cases(log: DataFrame) -> DataFrame:
    """Return one row per running save, with ``completed`` and features based only on that save and earlier changes.

    ``completed`` is final only if the log is complete up to the save's ``fire_ms``.
    """
    event_ms = F.col("event_ms")
    feature_cols = (
        expr.cast("float").alias(name)
        for name, expr in _build_features(event_ms).items()
    )
    return _get_saves_with_history(log, event_ms).select(
        "seq", "deadline_id", event_ms, "fire_ms", "completed", *feature_cols
    )


def build_landmark_dataset(
    log: DataFrame, stored_ms: int, as_of_ms: int, n_landmarks: int = LANDMARKS
) -> DataFrame:
    """Return one row per record and landmark time ``at_ms`` at which it was running, up to and including ``as_of_ms``.

    The log contains the records stored at ``stored_ms`` and the changes up to ``as_of_ms``. Earlier landmarks
    include only rows whose ``fire_ms`` has passed, so their ``completed`` label is final. Filtering on that
    alone, rather than on whether a change has already determined the outcome, keeps the completion rate unbiased.
    """
    since_ms = F.coalesce("event_ms", F.lit(stored_ms))
    fire_ms = F.col("fire_ms")
    at_ms = F.col("at_ms")
    period_ms = max((as_of_ms - stored_ms) // n_landmarks, 1)
    from_ms = F.when(
        fire_ms <= as_of_ms, F.greatest(since_ms, F.lit(stored_ms))
    ).otherwise(as_of_ms)
    first_ms = ceil_to_tick(from_ms, as_of_ms, period_ms)
    last_ms = F.least(F.col("target_ms") - 1, F.col("next_ms") - 1, F.lit(as_of_ms))
    landmark_ms = F.explode(
        F.when(
            first_ms <= last_ms,
            F.sequence(first_ms, last_ms, F.lit(period_ms).cast("long")),
        )
    )
    age_ms = F.greatest(at_ms - since_ms, F.lit(0)) + MINUTE_MS
    features = _build_features(at_ms) | {
        "log_age": F.log(age_ms / HOUR_MS),
        "log_stretch": F.log1p((fire_ms - at_ms) / age_ms),
        "is_stored": F.isnull("event_ms").cast("double"),
    }
    features["stored_log_lead"] = features["is_stored"] * features["log_lead"]
    running_saves = _get_saves_with_history(log, since_ms).withColumn(
        "at_ms", landmark_ms
    )
    feature_cols = (
        features[name].cast("float").alias(name) for name in RUNNING_FEATURES
    )
    return running_saves.select(
        "seq", "deadline_id", "at_ms", "fire_ms", "completed", *feature_cols
    )


def _get_saves_with_history(log: DataFrame, since_ms: Column) -> DataFrame:
    """Return one row per running save, with ``completed`` and cumulative sums over its id's earlier changes."""
    timeline = build_id_timeline(log)
    changes = timeline.for_several_scans(log.drop("label"))
    with_next = with_fire_ms(
        timeline.scan(changes, keep="last", next_ms=first_after(F.col("event_ms")))
    )
    # An earlier change's outcome is known by the time of the next change, so nothing leaks from after the save.
    completed = fires_before_next_change(F.col("fire_ms"), F.col("next_ms"))
    log_gap = F.log1p(F.col("next_ms") - since_ms)
    history = timeline.scan(
        with_next,
        n_changes=sum_before(F.lit(1)),
        n_completed=sum_before((arms_alarm() & completed).cast("int")),
        n_replaced=sum_before((arms_alarm() & ~completed).cast("int")),
        log_gaps=sum_before(log_gap),
        last_log_gap=last_before(log_gap),
    )
    return history.filter(arms_alarm()).withColumn("completed", completed)


def _build_features(at_ms: Column) -> dict[str, Column]:
    log_lead = F.log(F.col("fire_ms") - at_ms)
    return {
        "log_lead": log_lead - math.log(HOUR_MS),
        "log_lead_squared": (log_lead - math.log(HOUR_MS)) ** 2,
        "usual_slack": F.zeroifnull(F.try_divide("log_gaps", "n_changes") - log_lead),
        "last_slack": F.zeroifnull(F.col("last_log_gap") - log_lead),
        "completion_odds": F.log(
            (F.col("n_completed") + 2) / (F.col("n_replaced") + 2)
        ),
        "log_history": F.log1p(F.log1p("n_changes")),
        "is_new": (F.col("n_changes") == 0).cast("double"),
    }


@dataclass(frozen=True)
class CompletionModel:
    """The coefficients of the logistic regression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> CompletionModel:
        """Fit on examples with final labels. If either class is absent, fall back to the smoothed base rate."""
        n_completed, n_replaced = train_df.agg(
            F.count_if("completed"), F.count_if(~F.col("completed"))
        ).first()
        if not (n_completed and n_replaced):
            return cls(
                math.log((n_completed + 1) / (n_replaced + 1)),
                dict.fromkeys(features, 0.0),
            )
        examples = train_df.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("completed").cast("double").alias("label"),
        )
        model = LogisticRegression(
            maxIter=2**31 - 1, tol=TOLERANCE, regParam=RIDGE
        ).fit(examples)
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> CompletionModel:
        """Load a model from the output of :meth:`to_table`."""
        weights = table.first().asDict()
        return cls(weights.pop("intercept"), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame with one column per coefficient."""
        coefficients = {"intercept": self.intercept, **self.weights}
        return spark.range(1, numPartitions=1).select(
            *(F.lit(w).alias(name) for name, w in coefficients.items())
        )

    def probability(self) -> Column:
        """Return the predicted completion probability for rows of the same kind as the training data."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))
