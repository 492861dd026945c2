"""Attendance to date per student and course, brought up to date one landed day at a time.

The totals lie in buckets by student and course.  A new day is summed up first, and
only its sums move, to the buckets they belong to: the stored totals, which hold the
whole history, are read where they are and written again in the same layout.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.session import run_dir, use_utc
from campusflow.sources.tables import read_input

KEYS = ("student_id", "course_id")

# Files the totals are spread over; choose it so that one bucket fits in a task's memory.
BUCKETS = 16

# The first run takes all landed days but the last ones, which are then added as they would land.
DAILY_RUNS = 3


def daily_sums(attendance: DataFrame) -> DataFrame:
    """Marks, attended sessions and the last landed day per student and course; marks that lack either don't count."""
    return (
        attendance.dropna(subset=[*KEYS])
        .groupBy(*KEYS)
        .agg(F.count("*").alias("sessions"), F.count_if("attended").alias("attended"), F.max("dt").alias("last_dt"))
    )


def with_day(totals: DataFrame, sums: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``totals``, stored in ``buckets``, with the ``sums`` of days that aren't in them yet."""
    # Without this, a session with more shuffle partitions than buckets would move the totals too.
    sums = sums.repartition(buckets, *KEYS)

    def both(name: str) -> F.Column:
        return (F.coalesce(totals[name], F.lit(0)) + F.coalesce(sums[name], F.lit(0))).alias(name)

    last = F.greatest(totals["last_dt"], sums["last_dt"]).alias("last_dt")
    return totals.join(sums, [*KEYS], "full").select(*KEYS, both("sessions"), both("attended"), last)


def store_totals(totals: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``totals`` written as a new table in buckets, and read back.

    The state before stays as it is, so a run that dies half-way can be repeated.
    """
    spark = totals.sparkSession
    table = f"attendance_to_date_{uuid.uuid4().hex}"
    path = run_dir(spark, "attendance_to_date")
    totals.write.format("parquet").bucketBy(buckets, *KEYS).sortBy(*KEYS).option("path", path).saveAsTable(table)
    return spark.table(table)


def run_attendance_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the landed history, then of its last days one by one."""
    use_utc(spark)
    attendance = read_input(spark, root, "lms_attendance")
    last = attendance.agg(F.max("dt")).first()[0]
    if last is None:
        return daily_sums(attendance)
    daily = [last - timedelta(days=n) for n in reversed(range(DAILY_RUNS))]
    # Dealt like the buckets, so that each is written by one task.
    totals = store_totals(daily_sums(attendance.where(F.col("dt") < daily[0])).repartition(BUCKETS, *KEYS))
    for day in daily:
        totals = store_totals(with_day(totals, daily_sums(attendance.where(F.col("dt") == day))))
    return totals
