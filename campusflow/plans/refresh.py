"""The daily academic batch as one Spark application.

1. land every LMS response day into the raw tables (a day with no rows fails
   the run - nothing downstream is built from a broken landing);
2. validate the newest landed grades day (reported, never blocking);
3. rebuild silver grades and silver attendance over all landed days;
4. compute and overwrite the gold student features, and add the snapshot to
   the dated history (``gold/student_features_daily``, the table the backfill
   writes) so point-in-time retrieval gains one day;
5. hold the gold table to its contract (reported, never blocking).

Every step replaces what it owns - landed days, whole silver tables, the gold
snapshot - so a rerun, or a rerun after a stop at any step, leaves the tables
as one clean run would.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from campusflow.functions.timestamps import DEFAULT_AS_OF
from campusflow.plans import academic, ingestion, quality
from campusflow.session import use_utc
from campusflow.sources import schemas


def daily_refresh(
    spark: SparkSession,
    responses: DataFrame,
    warehouse: str,
    roster: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the daily batch against the warehouse folder and return the gold table as read back.

    ``<warehouse>/raw/{grades,attendance}`` hold the landed days (``dt=``
    folders); silver, gold and quality reports are written next to them.
    """
    use_utc(spark)
    root = warehouse.rstrip("/")
    ingestion.land_days(spark, responses, f"{root}/raw")

    raw_grades = spark.read.schema(schemas.LMS_GRADES).parquet(f"{root}/raw/grades")
    raw_attendance = spark.read.schema(schemas.LMS_ATTENDANCE).parquet(f"{root}/raw/attendance")
    quality.record_report(quality.raw_grades_suite(raw_grades), f"{root}/quality/raw_grades_suite")

    silver_grades = academic.silver_grades_table(spark, f"{root}/silver/grades")
    silver_attendance = academic.silver_attendance_table(spark, f"{root}/silver/attendance")
    academic.write_silver_grades(raw_grades, silver_grades)
    academic.write_silver_attendance(raw_attendance, silver_attendance)

    gold = academic.gold_table(spark, f"{root}/gold/student_features")
    academic.write_gold_snapshot(
        academic.student_features(silver_grades.read(), silver_attendance.read(), as_of), gold
    )
    written = gold.read()
    academic.write_backfill(written, f"{root}/gold/student_features_daily")
    quality.record_report(
        quality.student_features_contract(written, roster, as_of), f"{root}/quality/student_features_contract"
    )
    return written
