"""Distinct visitors from stored daily summaries."""

import tempfile
from datetime import date, datetime, timedelta

import pytest

from campusflow.plans import visitors
from campusflow.session import use_utc

EVENTS = "room_id string, student_id string, event_type string, event_ts timestamp"
MONDAY = datetime(2024, 1, 22, 9)


def _entries(room, people, day=0):
    return [(room, f"s{n}", "entered_classroom", MONDAY + timedelta(days=day)) for n in people]


def test_large_rooms_stay_within_the_error_bound(spark):
    use_utc(spark)
    people = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 'A', 'B') AS room_id", "cast(id div 4 AS STRING) AS student_id", "'entered_classroom' AS event_type",
        "timestamp'2024-01-22 09:00:00' + make_interval(0, 0, 0, cast(id % 5 AS INT)) AS event_ts")
    daily = visitors.daily_visitors(people)
    total = visitors.visitors_between(daily, date(2024, 1, 22), date(2024, 1, 26)).collect()
    assert len(total) == 2 and all(abs(r.visitors - 50_000) <= 2500 for r in total)
    pair = spark.createDataFrame([("A", "B")], "room_id string, other_room_id string")
    shared = visitors.shared_visitors(daily, date(2024, 1, 22), date(2024, 1, 26), pair).first().visitors
    assert abs(shared - 50_000) <= 2500


def test_people_count_once_per_span_and_in_what_rooms_share(spark):
    use_utc(spark)
    rows = _entries("A", range(10)) + _entries("A", range(5, 12), 6) + _entries("A", [0], 7) + _entries("B", range(8, 20), 1)
    rows += _entries("A", range(10)) + [("A", "other", "left_classroom", MONDAY)]
    path = tempfile.mkdtemp(prefix="campusflow-visitors-") + "/daily"
    stored = visitors.store_daily_visitors(spark.createDataFrame(rows, EVENTS), path)
    trailing = visitors.trailing_visitors(stored, {"week": 7, "month": 30}).where("room_id = 'A'").orderBy("day").collect()
    assert [(r.week, r.month) for r in trailing] == [(10, 10), (12, 12), (8, 12)]
    pair = spark.createDataFrame([("A", "B")], "room_id string, other_room_id string")
    shared = visitors.shared_visitors(stored, date(2024, 1, 22), date(2024, 1, 29), pair).collect()
    assert [r.visitors for r in shared] == [4]


def test_a_day_stored_again_is_replaced(spark):
    use_utc(spark)
    path = tempfile.mkdtemp(prefix="campusflow-visitors-") + "/daily"
    visitors.store_daily_visitors(spark.createDataFrame(_entries("A", range(3)) + _entries("A", range(9), 1), EVENTS), path)
    stored = visitors.store_daily_visitors(spark.createDataFrame(_entries("A", range(5)), EVENTS), path)
    days = visitors.trailing_visitors(stored, {"day": 1}).orderBy("day").collect()
    assert [r.day for r in days] and [r[2] for r in days] == [5, 9]
