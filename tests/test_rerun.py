"""Reruns replace what a job owns instead of duplicating it."""

import tempfile

from pyspark.sql import functions as F

from campusflow.plans import ingestion, refresh
from campusflow.sources import schemas
from campusflow.sources.tables import overwrite_partitions, read_input
from tests.conftest import data_root


def _day_counts(spark, path, schema):
    return sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).groupBy("dt").count().collect())


def test_landing_a_day_twice_replaces_it(spark):
    root = data_root("sf0.01")
    raw = tempfile.mkdtemp(prefix="campusflow-raw-") + "/raw"
    responses = read_input(spark, root, "lms_responses")
    first = sorted(map(tuple, ingestion.land_days(spark, responses, raw).collect()))
    grades_once = _day_counts(spark, f"{raw}/grades", schemas.LMS_GRADES)
    second = sorted(map(tuple, ingestion.land_days(spark, responses, raw).collect()))
    assert first == second
    assert _day_counts(spark, f"{raw}/grades", schemas.LMS_GRADES) == grades_once


def test_landing_one_day_leaves_other_days(spark):
    root = data_root("sf0.01")
    raw = tempfile.mkdtemp(prefix="campusflow-raw-") + "/raw"
    responses = read_input(spark, root, "lms_responses")
    ingestion.land_days(spark, responses, raw)
    before = dict(_day_counts(spark, f"{raw}/attendance", schemas.LMS_ATTENDANCE))
    last_day = max(before)
    ingestion.land_days(spark, responses.where(F.col("dt") == F.lit(last_day)), raw)
    assert dict(_day_counts(spark, f"{raw}/attendance", schemas.LMS_ATTENDANCE)) == before


def test_daily_refresh_rerun_gives_the_same_tables(spark):
    root = data_root("odd")
    warehouse = tempfile.mkdtemp(prefix="campusflow-wh-")
    overwrite_partitions(read_input(spark, root, "lms_grades"), f"{warehouse}/raw/grades", ["dt"])
    overwrite_partitions(read_input(spark, root, "lms_attendance"), f"{warehouse}/raw/attendance", ["dt"])
    args = (read_input(spark, root, "lms_responses"), warehouse, read_input(spark, root, "student_roster"))
    first = refresh.daily_refresh(spark, *args)
    first_rows = sorted(map(repr, first.collect()))
    raw_days = _day_counts(spark, f"{warehouse}/raw/grades", schemas.LMS_GRADES)
    second = refresh.daily_refresh(spark, *args)
    assert sorted(map(repr, second.collect())) == first_rows
    assert _day_counts(spark, f"{warehouse}/raw/grades", schemas.LMS_GRADES) == raw_days


def test_landed_file_report_flags_missing_days(spark):
    import datetime as dt

    root = data_root("sf0.01")
    raw = tempfile.mkdtemp(prefix="campusflow-raw-") + "/raw"
    ingestion.land_days(spark, read_input(spark, root, "lms_responses"), raw)
    days = spark.createDataFrame([(dt.date(2024, 1, 29),), (dt.date(2024, 1, 30),), (dt.date(2024, 2, 2),)], "dt date")
    report = {r.dt: (r.files > 0, r.success) for r in ingestion.landed_file_report(spark, f"{raw}/grades", days).collect()}
    assert report == {dt.date(2024, 1, 29): (True, True), dt.date(2024, 1, 30): (True, True), dt.date(2024, 2, 2): (False, False)}


def test_daily_refresh_adds_its_snapshot_to_the_history(spark):
    root = data_root("odd")
    warehouse = tempfile.mkdtemp(prefix="campusflow-wh-")
    overwrite_partitions(read_input(spark, root, "lms_grades"), f"{warehouse}/raw/grades", ["dt"])
    overwrite_partitions(read_input(spark, root, "lms_attendance"), f"{warehouse}/raw/attendance", ["dt"])
    args = (read_input(spark, root, "lms_responses"), warehouse, read_input(spark, root, "student_roster"))
    gold = refresh.daily_refresh(spark, *args)
    refresh.daily_refresh(spark, *args)
    history = spark.read.schema(schemas.STUDENT_FEATURES).parquet(f"{warehouse}/gold/student_features_daily")
    assert history.count() == gold.count()
    assert history.select("event_ts").distinct().count() == 1


def test_silver_rebuild_records_its_stage_counts(spark):
    from campusflow.plans import academic

    table = academic.silver_grades_table(spark, tempfile.mkdtemp(prefix="campusflow-silver-"))
    raw = read_input(spark, data_root("odd"), "lms_grades")
    counts = academic.write_silver_grades(raw, table)
    assert counts["raw"] == raw.count() and counts["silver"] == table.read().count()
    logged = {r.stage: r.row_count for r in spark.read.parquet(f"{table.root}/_stage_counts").collect()}
    assert logged == counts
