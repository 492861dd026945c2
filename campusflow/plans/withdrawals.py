"""Predicting who is about to leave: a dated training set and a test on later weeks.

Every week each student still enrolled gives one row with the features known at
that moment and whether they withdrew in the following seven days.  Since nothing
from after the moment enters a row, a model trained on earlier weeks can be judged
fairly on the last one.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.timestamps import instant
from campusflow.plans import academic, risk_model
from campusflow.plans.features import STUDENT_FEATURES_V1, features_by_reference, historical_features, student_history
from campusflow.session import run_dir, use_utc
from campusflow.sources.tables import read_input

SNAPSHOTS = tuple(datetime(2024, 1, day, tzinfo=timezone.utc) for day in (3, 10, 17, 24))
HORIZON_DAYS = 7
REFERENCES = (
    "student_features_v1:avg_grade_last_30d",
    "student_features_v1:attendance_rate_30d",
    "student_features_v1:grades_count_30d",
    "student_features_v1:risk_score",
    "coursework:assignments_submitted_rate",
)
FEATURES = [reference.split(":")[1] for reference in REFERENCES]

_log = logging.getLogger(__name__)


def enrolled(roster: DataFrame, withdrawals: DataFrame, snapshots: Sequence[datetime] = SNAPSHOTS) -> DataFrame:
    """Each student at each snapshot until they withdraw, and whether that happens within the next week."""
    times = F.explode(F.array(*[instant(t) for t in snapshots])).alias("snapshot_ts")
    left_after = F.date_diff("withdrawn_on", F.to_date("snapshot_ts"))
    return (
        roster.join(withdrawals.select("student_id", "withdrawn_on"), "student_id", "left")
        .select("student_id", "withdrawn_on", times)
        .where(F.col("withdrawn_on").isNull() | (left_after > 0))
        .select("student_id", "snapshot_ts", F.coalesce(left_after <= HORIZON_DAYS, F.lit(False)).alias("withdrew"))
    )


def coursework_history(assignments: DataFrame, snapshots: Sequence[datetime] = SNAPSHOTS) -> DataFrame:
    """The submission rate of every student at each snapshot."""
    rates = [
        academic.submission_rate(assignments, t).select(
            "student_id", instant(t).alias("snapshot_ts"), "assignments_submitted_rate"
        )
        for t in snapshots
    ]
    history = rates[0]
    for rate in rates[1:]:
        history = history.unionByName(rate)
    return history


def training_set(students: DataFrame, history: DataFrame, coursework: DataFrame) -> DataFrame:
    """``students`` (student_id, snapshot_ts, withdrew) with the features known at each snapshot."""

    def fetch(rows: DataFrame, view: str, fields: list[str]) -> DataFrame:
        if view == "coursework":
            return rows.join(coursework.select("student_id", "snapshot_ts", *fields), ["student_id", "snapshot_ts"], "left")
        return historical_features(rows, STUDENT_FEATURES_V1, history, fields, "snapshot_ts")

    found = features_by_reference(students, REFERENCES, fetch)
    plain = {reference.replace(":", "__"): name for reference, name in zip(REFERENCES, FEATURES)}
    return found.withColumnsRenamed(plain).select("student_id", "snapshot_ts", *FEATURES, "withdrew")


def model_inputs(rows: DataFrame, scored_from: datetime) -> DataFrame:
    """Numbers for the model: each feature, 0 where it is missing, and whether it is known."""
    filled = [F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in FEATURES]
    known = [F.col(name).isNotNull().cast("double").alias(f"has_{name}") for name in FEATURES]
    label = F.col("withdrew").cast("double").alias("label")
    return rows.select("student_id", *filled, *known, label, (F.col("snapshot_ts") >= instant(scored_from)).alias("held_out"))


def backtest(rows: DataFrame, model_path: str, scored_from: datetime = SNAPSHOTS[-1]) -> DataFrame:
    """Chance of withdrawing for the rows from ``scored_from`` on, by a model of the rows before it."""
    inputs = model_inputs(rows, scored_from)
    model = risk_model.fit_and_save(inputs, model_path, [*FEATURES, *[f"has_{name}" for name in FEATURES]])
    scored = risk_model.score(model, inputs.where("held_out"))
    return scored.select("student_id", F.col("dropped_out").alias("withdrew"), F.col("dropout_probability").alias("probability"))


def ranking_quality(scored: DataFrame) -> float:
    """How often a student who withdrew is ranked above one who did not (area under the ROC curve)."""
    labelled = scored.select(F.col("withdrew").cast("double").alias("label"), "probability")
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(labelled)


def run_training_set(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    earliest = max(SNAPSHOTS[0] - STUDENT_FEATURES_V1.ttl, academic.BACKFILL_FIRST_DAY)
    return training_set(
        enrolled(read_input(spark, root, "student_roster"), read_input(spark, root, "student_withdrawals")),
        student_history(spark, root, earliest, SNAPSHOTS[-1]),
        coursework_history(read_input(spark, root, "assignment_work")),
    )


def run_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the last week; how well they rank goes to the log and to ``report`` beside the model."""
    folder = run_dir(spark, "withdrawal_backtest")
    run_training_set(spark, root).write.parquet(f"{folder}/rows")
    backtest(spark.read.parquet(f"{folder}/rows"), f"{folder}/model").write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    report = scored.agg(F.count("*").alias("students"), F.count_if("withdrew").alias("withdrew")).withColumn(
        "area_under_roc", F.lit(ranking_quality(scored))
    )
    report.write.json(f"{folder}/report")
    _log.info("withdrawal model: %s", report.first())
    return scored
