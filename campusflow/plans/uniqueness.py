"""Uniqueness of grade ids over the whole history, checked day by day.

The ids of every landed day are kept in an index of their own.  A new day is added
to it and compared with it, so earlier days' grades are never read again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators.sizing import broadcast_if_small
from campusflow.session import run_dir, use_utc
from campusflow.sources import schemas
from campusflow.sources.tables import overwrite_partitions, read_back, read_if_written, read_input

SEEN_IDS = schemas.schema_of("grade_id STRING, copies BIGINT, dt DATE")
REPEATED_IDS = schemas.schema_of("grade_id STRING, dt DATE, first_dt DATE, previous_dt DATE, copies BIGINT")

# The first check takes all landed days but the last ones, which are then checked as they would land.
DAILY_CHECKS = 5


def check_days(grades: DataFrame, index_path: str) -> DataFrame:
    """Ids among ``grades`` that an earlier day had landed too, one row per id and day.

    ``grades`` holds one or more whole days.  Their ids go into the index at
    ``index_path``, replacing what it had for these days.  Rows without an id
    don't count.
    """
    counted = grades.where(F.col("grade_id").isNotNull()).groupBy("grade_id", "dt").agg(F.count("*").alias("copies"))
    overwrite_partitions(counted, index_path, ["dt"])
    index = read_back(grades.sparkSession, index_path, SEEN_IDS)
    days = [row.dt for row in grades.select("dt").distinct().collect()]
    asked = broadcast_if_small(index.where(F.col("dt").isin(days)).select("grade_id").distinct())
    by_day = Window.partitionBy("grade_id").orderBy("dt")  # one row per day
    until = index.where(F.col("dt") <= max(days)) if days else index.where("false")
    seen = until.join(asked, "grade_id", "left_semi").select(
        "grade_id", "dt", F.min("dt").over(by_day).alias("first_dt"), F.lag("dt").over(by_day).alias("previous_dt"), "copies"
    )
    return seen.where(F.col("dt").isin(days) & F.col("previous_dt").isNotNull())


def run_repeated_grade_ids(spark: SparkSession, root: str) -> DataFrame:
    """Check the landed history at once, then its last days one by one, and return all reports."""
    use_utc(spark)
    work = run_dir(spark, "repeated_grade_ids")
    grades = read_input(spark, root, "lms_grades")
    last = grades.agg(F.max("dt")).first()[0]
    if last is None:
        return spark.createDataFrame([], REPEATED_IDS)
    daily = [last - timedelta(days=n) for n in reversed(range(DAILY_CHECKS))]
    for days in [F.col("dt") < daily[0], *(F.col("dt") == day for day in daily)]:
        overwrite_partitions(check_days(grades.where(days), f"{work}/index"), f"{work}/reports", ["dt"])
    reports = read_if_written(spark, f"{work}/reports", REPEATED_IDS)
    return reports.select(*REPEATED_IDS.fieldNames())
