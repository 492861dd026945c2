"""Landing, JSON and export cases with hand-written expectations; all responses are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campusflow.functions import jsonfields as J
from campusflow.functions.timestamps import parse_instant
from campusflow.plans import campus, ingestion
from campusflow.sources import schemas
from campusflow.sources.delimited import read_timetable_csv, write_csv_export

DAY = dt.date(2024, 1, 30)
GRADE = '{"grade_id": "g1", "student_id": "s", "course_id": "c", "grade": 4, "graded_at": "2024-01-30T10:00:00Z"}'


def _responses(spark, *rows):
    full = [(i, f"http://lms/{path}", DAY, dt.datetime(2024, 1, 30, i), status, body) for i, path, status, body in rows]
    return spark.createDataFrame(full, schemas.LMS_RESPONSES)


def test_text_after_a_value_is_not_json(spark):
    cases = {
        "[1]": True, ' {"a": [1, 2]} ': True, "4": True, "null": True, "{}": True, "[1] <html>": False, "{} {}": False,
        "{},{}": False, "1],[2": False, "[1]]": False, "": False, " ": False, "{": False, "[1],": False, "1, 2] x": False,
    }
    rows = spark.createDataFrame([(t,) for t in [*cases, None]], "t string").select("t", J.parse("t").isNotNull().alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == cases | {None: False}


def test_numbers_and_times_are_taken_exactly(spark):
    numbers = {"4": 4, "4.0": 4, "4.00000000000000000001": None, "4.5": None, "4e0": 4, '"4"': None}
    rows = spark.createDataFrame([(t, f'{{"n": {t}}}') for t in numbers], "t string, j string")
    got = rows.select("t", J.integral_field(J.parse("j"), "n").alias("n")).collect()
    assert {r.t: r.n for r in got} == numbers
    times = spark.createDataFrame([("2024-01-30T10:00:00Z\n",), ("2024-01-30T10:00:00Z",)], "t string")
    assert sorted(r[0] for r in times.select(parse_instant("t").isNull()).collect()) == [False, True]


def test_empty_rerun_stops_before_replacing_anything(spark, tmp_path):
    good = (1, "api/v1/grades", 200, f"[{GRADE}, {GRADE}]")
    ingestion.land_days(spark, _responses(spark, good), str(tmp_path))
    before = spark.read.parquet(f"{tmp_path}/grades").collect()
    assert len(before) == 2
    with pytest.raises(ingestion.LandingError, match="grades 2024-01-30"):
        ingestion.land_days(spark, _responses(spark, good, (2, "api/v1/grades", 200, "[]")), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/grades").collect() == before


def test_repaired_response_leaves_quarantine(spark, tmp_path):
    shards = [(1, "a/api/v1/grades", 200, f"[{GRADE}]"), (2, "b/api/v1/grades", 200, "[] trailing")]
    assert [r.quarantined for r in ingestion.land_days(spark, _responses(spark, *shards), str(tmp_path)).collect()] == [1]
    shards.append((3, "b/api/v1/grades", 200, f"[{GRADE}]"))
    summary = ingestion.land_days(spark, _responses(spark, *shards), str(tmp_path)).collect()
    assert [(r.responses, r.objects, r.quarantined) for r in summary] == [(2, 2, 0)]
    assert spark.read.parquet(f"{tmp_path}/quarantine").where("quarantined").count() == 0


def test_missing_shards_are_named(spark):
    report = ingestion.shard_coverage(_responses(spark, (1, "api/v1/grades", 500, None), (2, "x/api/v1/grades", 200, f"[{GRADE}]")))
    assert {r.endpoint: r.outcome for r in report.collect()} == {
        "http://lms/api/v1/grades": "failed", "http://lms/x/api/v1/grades": "landed",
    }
    with pytest.raises(ingestion.LandingError, match="failed"):
        ingestion.require_coverage(report)


def test_exports_keep_spaces_and_empty_ids(spark, tmp_path):
    rooms = [(" r1 ", 1), ("", 2), (None, 3)]
    frame = spark.createDataFrame(rooms, "room_id string, entries long")
    campus.export_tsv(frame, f"{tmp_path}/t")
    assert sorted(map(tuple, campus.read_tsv(spark, f"{tmp_path}/t", frame.schema).collect()), key=lambda r: r[1]) == rooms
    slot = spark.range(1).select(
        F.lit(1).cast("long").alias("slot_id"), F.lit(" r 1 ").alias("room_id"), F.lit(None).cast("string").alias("course_id"),
        F.timestamp_seconds(F.lit(0)).alias("slot_start"), F.timestamp_seconds(F.lit(9)).alias("slot_end"),
        F.lit(None).cast("long").alias("capacity"),
    )
    write_csv_export(slot, f"{tmp_path}/c")
    assert read_timetable_csv(spark, f"{tmp_path}/c").collect() == slot.collect()
