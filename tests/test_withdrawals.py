"""The dated training set of the withdrawal model and its test on the last week."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from campusflow.plans import withdrawals
from campusflow.session import use_utc
from tests.compare import assert_matches_sql
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_set_matches_sql(spark, scale):
    root = data_root(scale)
    assert_matches_sql(withdrawals.run_training_set(spark, root), root, "dropout_training_set")


def test_backtest_scores_every_student_of_the_last_week(spark):
    root = data_root("sf0.01")
    last = withdrawals.run_training_set(spark, root).where("snapshot_ts >= '2024-01-24'").select("student_id", "withdrew")
    scored = withdrawals.run_backtest(spark, root)
    assert sorted(scored.select("student_id", "withdrew").collect()) == sorted(last.collect())
    assert scored.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count() == 0


@pytest.mark.parametrize("outcome", [True, False])
def test_one_known_outcome_is_certain(spark, outcome, tmp_path):
    use_utc(spark)
    days = [datetime(2024, 1, d, tzinfo=timezone.utc) for d in (10, 17, 24)]
    rows = spark.createDataFrame([(f"s{i}", day) for i in range(3) for day in days], "student_id string, snapshot_ts timestamp")
    features = [F.when(F.col("student_id") != "s0", F.lit(0.5)).alias(name) for name in withdrawals.FEATURES]
    known = F.when(F.col("snapshot_ts") < days[-1], F.lit(outcome)).otherwise(F.lit(not outcome)).alias("withdrew")
    scored = withdrawals.backtest(rows.select("*", *features, known), str(tmp_path / "model")).collect()
    assert [r.probability for r in scored] == [float(outcome)] * 3
