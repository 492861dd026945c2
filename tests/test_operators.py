"""Operator cases: keep-latest dedup (property-tested), tumbling windows, quality bounds."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from campusflow.operators.dedup import keep_greatest
from campusflow.operators.quality import RowCountBetween, run_checks
from campusflow.operators.windows import tumbling_counts

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.integers(0, 3)),
        st.sampled_from(["x", "y", None]),
    ),
    max_size=25,
)


def _brute_force(rows):
    """Sort each key's rows by the order columns descending, NULLs last, and take the first."""
    best = {}
    for r in rows:
        rank = tuple((v is not None, v if v is not None else 0) for v in r[1:])
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    return sorted((v[1] for v in best.values()), key=repr)


@settings(max_examples=12, deadline=None)
@given(ROWS, st.integers(1, 4))
def test_keep_greatest_matches_brute_force_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, o1 int, o2 int, v string").repartition(parts)
    got = keep_greatest(df, ["k"], ["o1", "o2"])
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_force(rows)
    again = keep_greatest(got, ["k"], ["o1", "o2"])
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)


def test_five_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 30, 10, 4, 59, 999999), "r"), (datetime(2024, 1, 30, 10, 5), "r")],
        "event_ts timestamp, room_id string",
    )
    got = sorted(r.event_time for r in tumbling_counts(df, "event_ts", "5 minutes", ["room_id"]).collect())
    assert got == [datetime(2024, 1, 30, 10, 0), datetime(2024, 1, 30, 10, 5)]


def test_row_count_bounds(spark):
    for n, ok in [(0, False), (99, False), (100, True), (100_000, True), (100_001, False)]:
        report = run_checks(spark.range(n), [RowCountBetween(100, 100_000)]).collect()[0]
        assert report.success is ok and report.evaluated == n and report.failed == (0 if ok else n)


def test_quality_report_per_group(spark):
    from campusflow.operators.quality import InSet, NotNull, Unique

    df = spark.createDataFrame(
        [("d1", "a", 2), ("d1", "a", 9), ("d1", None, None), ("d2", "b", 3)], "dt string, id string, grade int"
    )
    report = run_checks(df, [NotNull("id"), Unique(("id",)), InSet("grade", (2, 3))], by=["dt"])
    got = {(r.dt, r.check): (r.evaluated, r.failed, r.success) for r in report.collect()}
    assert got[("d1", "not_null")] == (3, 1, False)
    assert got[("d1", "unique")] == (2, 2, False)
    assert got[("d1", "in_set")] == (2, 1, False)
    assert got[("d2", "unique")] == (1, 0, True)
