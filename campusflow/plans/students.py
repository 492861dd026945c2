"""Students over time and across tables: periods of unchanged risk, and ids the roster doesn't know."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions.timestamps import utc_date
from campusflow.plans import academic
from campusflow.session import use_utc
from campusflow.sources.tables import read_input


def risk_periods(snapshots: DataFrame, last_day: datetime = academic.BACKFILL_LAST_DAY) -> DataFrame:
    """Runs of consecutive daily snapshots that give a student the same risk, as long as they can be.

    A period that reaches the snapshot of ``last_day`` is still open.
    """
    day = F.unix_date(utc_date("event_ts"))
    same = Window.partitionBy("student_id", "risk_score").orderBy("event_ts")
    runs = snapshots.where(F.col("student_id").isNotNull()).withColumn("run", day - F.row_number().over(same))
    periods = runs.groupBy("student_id", "risk_score", "run").agg(F.min("event_ts").alias("valid_from"), F.max("event_ts").alias("last"))
    closed = F.when(utc_date("last") < F.lit(last_day.date()), F.date_add(utc_date("last"), 1).cast("timestamp"))
    return periods.select("student_id", "valid_from", closed.alias("valid_to"), "risk_score")


def _spelling(name: str) -> Column:
    """An id without surrounding blanks and with A to Z in lower case; other characters count as written."""
    return F.translate(F.trim(name, F.lit(" \t\r\n")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def reconciled_ids(roster: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ids in ``tables`` that no roster row holds as written, with the student each one means.

    ``outcome`` is ``respelled`` if one roster id differs only in case and
    surrounding blanks, ``ambiguous`` if several do, ``unknown`` if none does.  One
    column per table counts the rows that hold the id.
    """
    counts = None
    for name, table in tables.items():
        own = table.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(F.count("*").alias(name))
        counts = own if counts is None else counts.unionByName(own, allowMissingColumns=True)
    ids = counts.groupBy("student_id").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in tables])
    known = roster.select("student_id").distinct()
    matches = known.groupBy(_spelling("student_id").alias("spelling")).agg(F.count("*").alias("found"), F.min("student_id").alias("match"))
    strange = ids.join(known, "student_id", "left_anti").withColumn("spelling", _spelling("student_id")).join(matches, "spelling", "left")
    outcome = F.when(F.col("found") == 1, "respelled").when(F.col("found") > 1, "ambiguous").otherwise("unknown")
    roster_id = F.when(F.col("found") == 1, F.col("match"))
    return strange.select("student_id", roster_id.alias("roster_id"), outcome.alias("outcome"), *tables)


def run_risk_periods(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return risk_periods(academic.compute_feature_backfill(spark, root))


def run_student_id_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    sources = {"grades": "lms_grades", "attendance_marks": "lms_attendance", "coursework": "assignment_work", "visits": "visit_events"}
    tables = {name: read_input(spark, root, table) for name, table in sources.items()}
    return reconciled_ids(read_input(spark, root, "student_roster"), tables)
