"""Hand-worked cases for cleaning and the gold student features."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from campusflow.plans import academic

GRADES = "grade_id string, student_id string, course_id string, grade bigint, graded_at string, dt date"
ATTENDANCE = "student_id string, course_id string, session_dt string, attended boolean, dt date"
AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)
D = date(2024, 1, 31)
IN_WINDOW = "2024-01-15T10:00:00+00:00"


def _grades(spark, rows):
    return spark.createDataFrame([(gid, s, "MATH-101", g, at, dt) for gid, s, g, at, dt in rows], GRADES)


def _attendance(spark, rows):
    return spark.createDataFrame([(s, "MATH-101", at, a, D) for s, a, at in rows], ATTENDANCE)


def test_student_features_worked_cases(spark):
    grades = _grades(
        spark,
        [
            ("a1", "a", 2, IN_WINDOW, D), ("a2", "a", 3, IN_WINDOW, D),
            ("b1", "b", 3, IN_WINDOW, D), ("b2", "b", 3, IN_WINDOW, D),
            ("c1", "c", 5, IN_WINDOW, D),
            ("e1", "e", 4, "2024-01-01T00:00:00+00:00", D),
            ("e2", "e", 2, "2023-12-31T23:59:59.999999+00:00", D),
            ("f1", "f", 5, "2024-02-01T00:00:00Z", D),
            ("g1", "g", 2, "2023-12-20T00:00:00+00:00", D),
        ],
    )
    attendance = _attendance(
        spark,
        [("a", True, IN_WINDOW), ("a", False, IN_WINDOW)]
        + [("b", True, IN_WINDOW)] * 3 + [("b", False, IN_WINDOW)] * 2
        + [("c", True, IN_WINDOW), ("c", False, IN_WINDOW), ("d", False, IN_WINDOW)],
    )
    out = academic.student_features(academic.silver_grades(grades), academic.silver_attendance(attendance), AS_OF)
    got = {r.student_id: (r.avg_grade_last_30d, r.grades_count_30d, r.attendance_rate_30d, r.risk_score) for r in out.collect()}
    assert got == {
        "a": (2.5, 2, 0.5, 0.8),
        "b": (3.0, 2, 0.6, 0.2),
        "c": (5.0, 1, 0.5, 0.6),
        "d": (None, None, 0.0, 0.6),
        "e": (4.0, 1, None, 0.2),
        "f": (5.0, 1, None, 0.2),
    }
    assert {r.event_ts for r in out.collect()} == {datetime(2024, 1, 31)}


def test_null_students_on_each_side_stay_apart(spark):
    grades = _grades(spark, [("x1", None, 4, IN_WINDOW, D)])
    attendance = _attendance(spark, [(None, True, IN_WINDOW)])
    out = academic.student_features(academic.silver_grades(grades), academic.silver_attendance(attendance), AS_OF)
    assert sorted((r.grades_count_30d or 0, r.attendance_rate_30d or 0) for r in out.collect()) == [(0, 1.0), (1, 0)]


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([("g1", 5), ("g2", 1), ("g3", 6)], [5]),
        ([("0", 2), ("1", 3), ("2", 4), ("3", 5)], [2, 3, 4, 5]),
        ([("g1", 5), ("g1", 5), ("g2", 4)], [4, 5]),
    ],
)
def test_valid_grade_filter_and_dedup(spark, rows, expected):
    raw = _grades(spark, [(gid, "s", g, IN_WINDOW, D) for gid, g in rows])
    assert sorted(r.grade for r in academic.valid_grades(raw).collect()) == expected


def test_order_of_dedup_and_filter(spark):
    raw = _grades(spark, [("g", "s", 4, IN_WINDOW, date(2024, 1, 1)), ("g", "s", 6, IN_WINDOW, date(2024, 1, 2))])
    assert academic.silver_grades(raw).count() == 0
    assert [r.grade for r in academic.valid_grades(raw).collect()] == [4]


def test_grade_and_time_typing(spark):
    # Made-up rows for the test, with deliberately malformed grades and times.
    raw = _grades(
        spark,
        [
            ("1", "s", 4294967300, "n/a", D),
            ("2", "s", 4, "31.01.2024 10:15", D),
            ("3", "s", 4, "2024-13-01T00:00:00+00:00", D),
            ("4", "s", 4, "2024-01-15T02:00:00+03:00", D),
            ("5", "s", 4, "2024-01-15T02:00:00", D),
            ("6", "s", None, "", D),
        ],
    )
    got = {r.grade_id: (r.grade, r.graded_at, r.event_date) for r in academic.normalize_grades(raw).collect()}
    assert got["1"] == (None, None, None)
    assert got["2"][1] is None and got["3"][1] is None and got["5"][1] is None and got["6"] == (None, None, None)
    assert got["4"] == (4, datetime(2024, 1, 14, 23, 0), date(2024, 1, 14))


def test_backfill_day_equals_snapshot_with_upper_bound(spark):
    grades = _grades(
        spark,
        [
            ("1", "s", 2, "2024-01-09T23:59:59.999999+00:00", D),
            ("2", "s", 5, "2024-01-10T00:00:00+00:00", D),
            ("3", "s", 3, "2023-12-11T00:00:00+00:00", D),
            ("4", "s", 4, "2023-12-10T23:59:59+00:00", D),
        ],
    )
    attendance = _attendance(spark, [("s", None, "2024-01-05T00:00:00+00:00")])
    day = datetime(2024, 1, 10, tzinfo=timezone.utc)
    hist = academic.feature_backfill(
        academic.silver_grades(grades), academic.silver_attendance(attendance), day, day
    ).collect()
    assert [(r.avg_grade_last_30d, r.grades_count_30d, r.attendance_rate_30d) for r in hist] == [(2.5, 2, None)]


def test_backfill_spreads_days_without_a_shuffle_and_keeps_null_students_apart(spark):
    grades = _grades(spark, [("1", None, 4, IN_WINDOW, D), ("2", "s", 5, IN_WINDOW, D), ("3", "s", 2, "2024-01-16T00:00:00Z", D)])
    attendance = _attendance(spark, [(None, True, IN_WINDOW), ("s", False, IN_WINDOW), ("t", None, IN_WINDOW)])
    first, last = datetime(2024, 1, 16, tzinfo=timezone.utc), datetime(2024, 1, 17, tzinfo=timezone.utc)
    history = academic.feature_backfill(academic.silver_grades(grades), academic.silver_attendance(attendance), first, last)
    got = [(r.event_ts.day, r.student_id, r.avg_grade_last_30d, r.grades_count_30d, r.attendance_rate_30d) for r in history.collect()]
    each_day = [(None, 4.0, 1, None), (None, None, None, 1.0), ("t", None, None, None)]
    expected = [(day, *row) for day in (16, 17) for row in each_day] + [(16, "s", 5.0, 1, 0.0), (17, "s", 3.5, 2, 0.0)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate explode")].replace("AdaptiveSparkPlan", ""), plan


def test_attendance_by_course_with_only_unknown_marks(spark):
    attendance = _attendance(spark, [("s1", None, IN_WINDOW), ("s1", None, IN_WINDOW), ("s2", True, IN_WINDOW)])
    attendance = attendance.withColumn("course_id", F.when(F.col("student_id") == "s1", "A").otherwise("B"))
    out = academic.attendance_by_course(academic.silver_attendance(attendance), AS_OF)
    got = {r.course_id: (r.marks, r.attendance_rate_30d, r.students, r.students_below_threshold) for r in out.collect()}
    assert got == {"A": (2, None, 1, 0), "B": (1, 1.0, 1, 0)}
