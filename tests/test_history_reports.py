"""Reports over histories: repeated ids, risk periods, unknown students, drift."""

import tempfile
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.plans import drift, students, uniqueness
from campusflow.plans.features import run_historical_features
from campusflow.session import use_utc
from tests.compare import assert_matches_sql
from tests.conftest import data_root

JOBS = {
    "repeated_grade_ids": uniqueness.run_repeated_grade_ids,
    "risk_periods": students.run_risk_periods,
    "student_id_reconciliation": students.run_student_id_reconciliation,
}
DAY = date(2024, 1, 10)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, name, scale):
    root = data_root(scale)
    assert_matches_sql(JOBS[name](spark, root), root, name)


def test_days_checked_in_any_portions_and_again_give_the_same_repeats(spark):
    rows = [(i, DAY + timedelta(days=d)) for d, ids in enumerate(["aabc", "bd", "", "abb", "e", "A"]) for i in ids] + [(None, DAY)] * 2
    grades = spark.createDataFrame(rows, "grade_id string, dt date")

    def repeats(portions):
        index, found = tempfile.mkdtemp(prefix="campusflow-ids-") + "/index", set()
        for days in portions:
            chosen = grades.where(F.col("dt").isin([DAY + timedelta(days=d) for d in days]))
            found |= {(r.grade_id, *((d - DAY).days for d in r[1:4]), r.copies) for r in uniqueness.check_days(chosen, index).collect()}
        return found

    expected = {("b", 1, 0, 0, 1), ("a", 3, 0, 0, 1), ("b", 3, 0, 1, 2)}
    for portions in ([range(6)], [[d] for d in range(6)], [[0, 1], [1], [3, 4, 5], [3], [0]]):
        assert repeats(portions) == expected


def test_periods_end_where_the_score_changes_or_a_day_is_missing(spark):
    use_utc(spark)
    start = datetime(2024, 1, 26)
    rows = [("s", start + timedelta(days=d), score) for d, score in enumerate([0.2, 0.2, 0.8, None, 0.8, 0.8]) if score]
    got = students.risk_periods(spark.createDataFrame(rows + [(None, start, 0.2)], "student_id string, event_ts timestamp, risk_score double"))
    days = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.risk_score) for r in got.collect())
    assert days == [(26, 28, 0.2), (28, 29, 0.8), (30, None, 0.8)]


def _exact_distance(one, other):
    """Greatest difference of the shares of values up to any point; NaN lies above all numbers."""
    if not len(one) or not len(other):
        return None
    points = np.concatenate([one, other])
    points = points[~np.isnan(points)]
    return max((abs((one <= x).mean() - (other <= x).mean()) for x in points), default=0.0)


def test_drift_is_close_to_the_exact_distance(spark):
    root = data_root("sf0.01")
    rows = run_historical_features(spark, root).toPandas()
    served = rows["event_timestamp"] >= datetime(2024, 1, 25)
    report = drift.run_feature_drift(spark, root).collect()
    assert len(report) == 3 * rows[served]["event_timestamp"].dt.date.nunique() > 0
    for r in report:
        own = rows[served & (rows["event_timestamp"].dt.date == r.day)][r.feature]
        before = rows[~served][r.feature]
        assert r.served == len(own) and r.missing_share == pytest.approx(own.isna().mean())
        assert r.training_missing_share == pytest.approx(before.isna().mean())
        exact = _exact_distance(before.dropna().to_numpy(float), own.dropna().to_numpy(float))
        assert (r.distance is None) == (exact is None) and (exact is None or abs(r.distance - exact) < 0.02)


def test_planted_drift_is_reported_and_equal_values_are_not(spark):
    rng = np.random.default_rng(3)
    nan = float("nan")
    trained = {"same": rng.normal(size=20_000), "shifted": rng.normal(size=20_000), "apart": np.zeros(20_000), "odd": np.full(20_000, nan)}
    today = {"same": rng.permutation(trained["same"]), "shifted": rng.normal(0.5, size=20_000), "apart": np.ones(20_000), "odd": np.where(rng.random(20_000) < 0.5, nan, 1.0)}
    frames = [spark.createDataFrame([tuple(map(float, row)) for row in zip(*side.values())], list(side)) for side in (trained, today)]
    served = frames[1].withColumn("day", F.lit(DAY)).withColumn("none", F.lit(None).cast("double"))
    report = drift.feature_drift(served, frames[0].withColumn("none", F.lit(1.0)), [*trained, "none"])
    got = {r.feature: r.distance for r in report.collect()}
    assert got["same"] < 0.02 and got["apart"] == 1 and got["none"] is None
    for name in ("shifted", "odd"):
        assert got[name] == pytest.approx(_exact_distance(trained[name], today[name]), abs=0.02)
    assert {r.feature for r in drift.drifted(report, 0.1).collect()} == {"shifted", "apart", "odd"}


def test_no_training_rows(spark):
    served = spark.createDataFrame([(DAY, 1.0)], "day date, v double")
    got = drift.feature_drift(served, served.where("false"), ["v"]).collect()
    assert [(r.served, r.missing_share, r.training_missing_share, r.distance) for r in got] == [(1, 0, None, None)]


def test_ids_are_matched_but_for_case_and_blanks(spark):
    roster = spark.createDataFrame([("st1",), ("St2",), ("st2",), ("é",)], "student_id string")
    table = spark.createDataFrame([(" ST1\n",), ("ST2",), ("É",), ("st1",), ("",), ("",), (None,)], "student_id string")
    got = {r.student_id: (r.roster_id, r.outcome, r.marks, r.others) for r in students.reconciled_ids(roster, {"marks": table, "others": table.where("student_id = ''")}).collect()}
    assert got == {" ST1\n": ("st1", "respelled", 1, 0), "ST2": (None, "ambiguous", 1, 0), "É": (None, "unknown", 1, 0), "": (None, "unknown", 2, 2)}
