"""Physical-plan properties the jobs rely on for scale."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from campusflow.plans import academic, campus, features, quality
from campusflow.sources.tables import read_input
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_payload_is_parsed_once_per_message(spark):
    plan = _plan(campus.run_event_window_counts(spark, data_root("sf0.001")))
    assert plan.count("parseJson") == 1


def test_top_rooms_is_a_top_k_not_a_full_sort(spark):
    rollup = campus.window_counts(campus.valid_events(read_input(spark, data_root("sf0.001"), "event_messages")))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(campus.top_rooms(rollup))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [
        academic.compute_student_features,
        academic.compute_feature_backfill,
        campus.run_room_utilization,
        features.run_historical_features,
        quality.run_grade_quality_by_day,
    ],
)
def test_no_python_in_jvm_jobs(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_python_transform_runs_in_arrow_batches(spark):
    plan = _plan(features.run_python_transform(spark, data_root("sf0.001")))
    assert "ArrowEvalPython" in plan


def test_training_reads_only_the_reachable_history(spark):
    plan = _plan(features.run_historical_features(spark, data_root("sf0.001")))
    assert re.search(r"Filter .*event_timestamp#\d+ >= 2024-.*event_timestamp#\d+ <= 2024-", plan)


def test_thirty_day_stats_prune_silver_partitions(spark):
    table = academic.silver_grades_table(spark, tempfile.mkdtemp(prefix="campusflow-silver-"))
    academic.write_silver_grades(read_input(spark, data_root("sf0.001"), "lms_grades"), table)
    formatted = academic.grade_stats(table.read())._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PartitionFilters: [isnotnull(event_date" in formatted and "2024-01-01" in formatted


def test_event_scan_reads_only_needed_columns(spark):
    df = campus.run_engagement_score(spark, data_root("sf0.001"))
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<payload:string>" in formatted


def test_dedup_is_combined_before_the_shuffle(spark):
    raw = read_input(spark, data_root("sf0.001"), "lms_grades")
    plan = _plan(academic.silver_grades(raw).where(F.lit(True)))
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2
