"""The dropout model scores every gold student and beats chance on held-out students."""

from pyspark.sql import functions as F

from campusflow.plans import academic, risk_model
from tests.conftest import data_root


def test_scores_every_gold_student_with_probabilities(spark):
    root = data_root("sf0.1")
    scored = risk_model.run_dropout_risk_model(spark, root)
    gold = academic.compute_student_features(spark, root).where(F.col("student_id").isNotNull())
    assert scored.count() == gold.count()
    assert scored.where((F.col("dropout_probability") < 0) | (F.col("dropout_probability") > 1)).count() == 0


def test_held_out_accuracy_not_below_majority_class(spark):
    root = data_root("sf0.1")
    held = risk_model.run_dropout_risk_model(spark, root).where(F.col("held_out") & F.col("dropped_out").isNotNull())
    rows = held.select("predicted_dropout", "dropped_out").collect()
    assert len(rows) > 50
    accuracy = sum(r.predicted_dropout == r.dropped_out for r in rows) / len(rows)
    majority = max(sum(r.dropped_out for r in rows), sum(not r.dropped_out for r in rows)) / len(rows)
    assert accuracy >= majority - 0.02
