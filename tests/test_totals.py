"""Attendance to date, added up day by day in a bucketed table."""

from datetime import date

import pytest

from campusflow.plans import totals
from tests.compare import assert_matches_sql
from tests.conftest import data_root

MARKS = "student_id string, course_id string, attended boolean, dt date"
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    root = data_root(scale)
    assert_matches_sql(totals.run_attendance_to_date(spark, root), root, "attendance_to_date")


def _two_days(spark):
    first = [("a", "x", True, FIRST), ("a", "x", False, FIRST), ("b", "x", None, FIRST), (None, "x", True, FIRST)]
    second = [("a", "x", True, SECOND), ("c", "y", True, SECOND), ("c", None, True, SECOND)]
    return [totals.daily_sums(spark.createDataFrame(rows, MARKS)) for rows in (first, second)]


def test_days_add_up(spark):
    first, second = _two_days(spark)
    after = totals.with_day(totals.store_totals(first, buckets=4), second, buckets=4)
    assert {tuple(r) for r in after.collect()} == {
        ("a", "x", 3, 2, SECOND), ("b", "x", 1, 0, FIRST), ("c", "y", 1, 1, SECOND),
    }


@pytest.mark.parametrize("buckets", [4, 16])
def test_only_the_new_day_is_shuffled(spark, buckets, capsys):
    first, second = _two_days(spark)
    totals.with_day(totals.store_totals(first, buckets), second, buckets).explain()
    plan = capsys.readouterr().out
    stored, new = plan[plan.index("Join") :].split("FileScan")
    assert "Exchange" not in stored
    assert f", {buckets}), REPARTITION_BY_NUM" in new
