"""Drift: do the feature values served each day still look like those a model was trained on?

Both sides are summed up as quantile sketches, which merge, stay small and need one
pass, however many values there are.  Their distance is the greatest difference
between the shares of values up to any point (Kolmogorov and Smirnov's statistic).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.timestamps import instant, utc_date
from campusflow.plans.features import DRIVER_HOURLY_STATS, run_historical_features

# A sketch of this size gives shares with an error of about 0.2%; values are compared at as many quantiles.
SKETCH_SIZE = 1600
QUANTILES = 400

TRAINED_BEFORE = datetime(2024, 1, 25, tzinfo=timezone.utc)


def value_summaries(rows: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per ``keys`` and feature: ``n`` rows, how many have a value, how many a number, and a sketch of these."""
    summaries = []
    for feature in features:
        value = F.col(feature).cast("double")
        number = F.when(~F.isnan(value), value)
        parts = [F.count(value).alias("present"), F.count(number).alias("numbers"), F.kll_sketch_agg_double(number, F.lit(SKETCH_SIZE)).alias("sketch")]
        summaries.append(F.struct(F.lit(feature).alias("feature"), *parts))
    grouped = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.array(*summaries).alias("summaries"))
    return grouped.select(*keys, "n", F.inline("summaries"))


def _quantiles(side: str) -> Column:
    """Evenly spaced quantiles of one side's numbers; none without numbers."""
    ranks = F.array(*[F.lit(i / QUANTILES) for i in range(QUANTILES + 1)])
    found = F.kll_sketch_get_quantile_double(f"{side}sketch", ranks)
    return F.when(F.col(f"{side}numbers") > 0, found).otherwise(F.array().cast("array<double>")).alias(f"{side}quantiles")


def _share(side: str, point: Column) -> Column:
    """Share of one side's values up to a point; NaN lies above all numbers."""
    below = F.size(F.filter(f"{side}quantiles", lambda value: value <= point))
    return F.greatest(below - 1, F.lit(0)) / QUANTILES * F.col(f"{side}numbers") / F.col(f"{side}present")


def _distance() -> Column:
    """Greatest difference of both sides' shares, at the quantiles of either."""
    points = F.array_distinct(F.concat("quantiles", "trained_quantiles"))
    apart = F.transform(points, lambda point: F.abs(_share("", point) - _share("trained_", point)))
    return F.coalesce(F.array_max(apart), F.lit(0.0))


def feature_drift(served: DataFrame, trained: DataFrame, features: Sequence[str], day: str = "day") -> DataFrame:
    """Per day and feature of the ``served`` rows, shares of missing values and the ``distance`` to the ``trained`` rows."""
    before = value_summaries(trained, [], features)
    before = before.withColumnsRenamed({name: f"trained_{name}" for name in before.columns if name != "feature"})
    both = value_summaries(served, [day], features).join(before, "feature").select("*", _quantiles(""), _quantiles("trained_"))
    comparable = (F.col("present") > 0) & (F.col("trained_present") > 0)
    return both.select(
        day,
        "feature",
        F.col("n").alias("served"),
        (1 - F.col("present") / F.col("n")).alias("missing_share"),
        F.when(F.col("trained_n") > 0, 1 - F.try_divide("trained_present", "trained_n")).alias("training_missing_share"),
        F.when(comparable, _distance()).alias("distance"),
    )


def drifted(report: DataFrame, limit: float) -> DataFrame:
    """The days and features of a drift report whose distance exceeds ``limit``."""
    return report.where(F.col("distance") > limit)


def run_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each served day's driver features against those of the training period."""
    rows = run_historical_features(spark, root)
    trained = F.col("event_timestamp") < instant(TRAINED_BEFORE)
    served = rows.where(~trained).withColumn("day", utc_date("event_timestamp"))
    return feature_drift(served, rows.where(trained), DRIVER_HOURLY_STATS.field_names)
