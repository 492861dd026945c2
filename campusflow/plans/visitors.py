"""Distinct visitors of rooms over any days, from small daily summaries.

Distinct counts don't add up: someone who comes on two days counts once.  Each
room's day is therefore stored as a theta sketch, a fixed-size sample of hashed
student ids.  Sketches merge exactly, so any set of days, and what two rooms have
in common, can be estimated without reading events again.  Up to ``2**SKETCH_SIZE``
visitors the counts are exact, beyond that their standard error is below 1%.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions.timestamps import utc_date
from campusflow.plans.campus import ENTERED
from campusflow.session import run_dir, use_utc
from campusflow.sources import schemas
from campusflow.sources.messages import valid_events
from campusflow.sources.tables import overwrite_partitions, read_back, read_input

SKETCH_SIZE = 14
TRAILING = {"visitors_7d": 7, "visitors_30d": 30}
DAILY_VISITORS = schemas.schema_of("room_id STRING, visitors BINARY, day DATE")


def daily_visitors(events: DataFrame) -> DataFrame:
    """One summary of the people who entered per room and day."""
    people = F.theta_sketch_agg(F.xxhash64("student_id"), F.lit(SKETCH_SIZE))
    entries = events.where(F.col("event_type") == ENTERED)
    return entries.groupBy("room_id", utc_date("event_ts").alias("day")).agg(people.alias("visitors"))


def store_daily_visitors(events: DataFrame, path: str) -> DataFrame:
    """Store the summaries of the days in ``events``, replacing just these days, and return the whole table."""
    overwrite_partitions(daily_visitors(events), path, ["day"])
    return read_back(events.sparkSession, path, DAILY_VISITORS)


def _merged() -> F.Column:
    return F.theta_union_agg("visitors", F.lit(SKETCH_SIZE))


def trailing_visitors(summaries: DataFrame, spans: Mapping[str, int] = TRAILING) -> DataFrame:
    """Per room and day, the distinct visitors of that day and the days before it, for spans of some days."""
    day = F.unix_date("day")
    by_day = Window.partitionBy("room_id").orderBy(day)
    counts = {name: F.theta_sketch_estimate(_merged().over(by_day.rangeBetween(1 - days, 0))) for name, days in spans.items()}
    return summaries.select("room_id", "day", *[count.alias(name) for name, count in counts.items()])


def visitors_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Distinct visitors per room from ``first`` to ``last``."""
    days = summaries.where(F.col("day").between(first, last))
    return days.groupBy("room_id").agg(F.theta_sketch_estimate(_merged()).alias("visitors"))


def shared_visitors(summaries: DataFrame, first: date, last: date, rooms: DataFrame) -> DataFrame:
    """For each pair of rooms (``room_id``, ``other_room_id``), how many people visited both from ``first`` to ``last``."""
    days = summaries.where(F.col("day").between(first, last))
    people = days.groupBy("room_id").agg(_merged().alias("people"))
    other = people.select(F.col("room_id").alias("other_room_id"), F.col("people").alias("other_people"))
    both = F.theta_sketch_estimate(F.theta_intersection("people", "other_people")).alias("visitors")
    return rooms.join(people, "room_id").join(other, "other_room_id").select("room_id", "other_room_id", both)


def run_trailing_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Store the summaries of all days, then answer the trailing week and month from them."""
    use_utc(spark)
    path = f"{run_dir(spark, 'room_visitors_trailing')}/daily_visitors"
    return trailing_visitors(store_daily_visitors(valid_events(read_input(spark, root, "event_messages")), path))
