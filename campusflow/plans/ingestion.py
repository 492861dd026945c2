"""Landing LMS responses as raw daily tables.

Each LMS shard answers ``/api/v1/grades`` and ``/api/v1/attendance`` with a
JSON array of flat objects.  For every endpoint and day only the latest
successful (2xx) response counts - earlier or failed attempts are retries.  A
counted body that is a JSON array lands one row per object; any other body is
quarantined whole, with its response id, and lands nothing.  A run parses its
bodies once into a staging table and counts what it is about to land: a dataset
and day without rows stops it before anything is replaced.  Days are written
under ``dt=`` folders, so a rerun replaces exactly the days it lands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions import jsonfields as J
from campusflow.operators.dedup import keep_greatest
from campusflow.session import run_dir, use_utc
from campusflow.sources import schemas
from campusflow.sources.tables import overwrite_partitions, read_input

GRADES = "grades"
ATTENDANCE = "attendance"
# Endpoint path suffix of each dataset.
ENDPOINT_SUFFIX = {GRADES: "/api/v1/grades", ATTENDANCE: "/api/v1/attendance"}

SUMMARY_COLUMNS = ["dataset", "dt", "responses", "objects", "quarantined"]
# One row per counted response; only quarantined ones carry their body.
QUARANTINE_SCHEMA = schemas.schema_of(
    "dataset STRING, response_id BIGINT, endpoint STRING, fetched_at TIMESTAMP, quarantined BOOLEAN, body STRING, dt DATE"
)


class LandingError(RuntimeError):
    """A dataset and day landed no rows."""


def dataset_of(endpoint: F.Column) -> F.Column:
    """``grades`` or ``attendance`` from the endpoint path, NULL for anything else."""
    return F.when(endpoint.endswith(ENDPOINT_SUFFIX[GRADES]), F.lit(GRADES)).when(
        endpoint.endswith(ENDPOINT_SUFFIX[ATTENDANCE]), F.lit(ATTENDANCE)
    )


def _successful(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("http_status").between(200, 299))


def _elements(responses: DataFrame) -> DataFrame:
    """One row per object element of bodies that are JSON arrays, with response id and day."""
    docs = responses.select("response_id", "dt", F.explode(F.array(J.array_elements(J.parse("body")))).alias("_items"))
    items = docs.select("response_id", "dt", F.explode("_items").alias("_item"))
    return items.where(J.is_object(F.col("_item")))


def _grade_fields(items: DataFrame) -> DataFrame:
    o = F.col("_item")
    return items.select(
        "response_id",
        J.string_field(o, "grade_id").alias("grade_id"),
        J.string_field(o, "student_id").alias("student_id"),
        J.string_field(o, "course_id").alias("course_id"),
        J.integral_field(o, "grade").alias("grade"),
        J.string_field(o, "graded_at").alias("graded_at"),
        "dt",
    )


def _attendance_fields(items: DataFrame) -> DataFrame:
    o = F.col("_item")
    return items.select(
        "response_id",
        J.string_field(o, "student_id").alias("student_id"),
        J.string_field(o, "course_id").alias("course_id"),
        J.string_field(o, "session_dt").alias("session_dt"),
        J.boolean_field(o, "attended").alias("attended"),
        "dt",
    )


PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {GRADES: _grade_fields, ATTENDANCE: _attendance_fields}


def parse_payloads(responses: DataFrame, dataset: str) -> DataFrame:
    """Typed rows of every successful response of ``dataset`` whose body is a JSON array."""
    ok = _successful(responses).where(F.col("endpoint").endswith(ENDPOINT_SUFFIX[dataset]))
    return PARSERS[dataset](_elements(ok))


def counted_responses(responses: DataFrame) -> DataFrame:
    """Per endpoint and day, the latest successful response (by fetch time, then response id).

    The newest is chosen by id and time alone; bodies are only looked up for it.
    """
    ok = _successful(responses).where(dataset_of(F.col("endpoint")).isNotNull())
    latest = keep_greatest(
        ok.select("endpoint", "dt", "fetched_at", "response_id"), ["endpoint", "dt"], ["fetched_at", "response_id"]
    )
    return ok.join(latest.select("response_id"), "response_id", "left_semi").select(
        "endpoint", "dt", "fetched_at", "response_id", "body", dataset_of(F.col("endpoint")).alias("dataset")
    )


def _stage(counted: DataFrame, path: str) -> DataFrame:
    """Parse every counted body once into ``path``: one row per element, or one for a body without any.

    A row has the fields of both datasets, of which its own are filled.
    """
    docs = counted.select(
        "dataset", "response_id", "dt", F.explode(F.array(J.array_elements(J.parse("body")))).alias("_items")
    )
    items = docs.select(
        "dataset", "response_id", "dt", F.col("_items").isNull().alias("quarantined"), F.explode_outer("_items").alias("_item")
    )
    o = F.col("_item")
    items.select(
        "dataset",
        "response_id",
        "dt",
        "quarantined",
        F.coalesce(J.is_object(o), F.lit(False)).alias("landed"),
        *[J.string_field(o, f).alias(f) for f in ("grade_id", "student_id", "course_id", "graded_at", "session_dt")],
        J.integral_field(o, "grade").alias("grade"),
        J.boolean_field(o, "attended").alias("attended"),
    ).write.parquet(path)
    return counted.sparkSession.read.parquet(path)


def land_days(spark: SparkSession, responses: DataFrame, raw_root: str) -> DataFrame:
    """Land every day present in ``responses`` under ``raw_root`` and return the landing summary.

    Writes ``<raw_root>/grades``, ``<raw_root>/attendance`` and
    ``<raw_root>/quarantine`` (``dt=`` folders, only the landed days replaced).
    Raises ``LandingError`` and replaces nothing when a dataset and day would
    land zero rows.
    """
    root = raw_root.rstrip("/")
    counted = counted_responses(responses)
    staged = _stage(counted, f"{run_dir(spark, 'landing')}/parsed")

    # One row per dataset and day seen in the responses, whatever their status.
    days = (
        responses.select(dataset_of(F.col("endpoint")).alias("dataset"), "dt")
        .where(F.col("dataset").isNotNull())
        .distinct()
    )
    per_day = staged.groupBy("dataset", "dt").agg(
        F.count_distinct("response_id").alias("responses"),
        F.count_if("landed").alias("objects"),
        F.count_if("quarantined").alias("quarantined"),
    )
    summary = days.join(per_day, ["dataset", "dt"], "left").select(
        "dataset", "dt", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in SUMMARY_COLUMNS[2:]]
    )
    landing = summary.select("dataset", "dt", "objects").collect()  # one row per dataset and day
    _require_rows(f"{r.dataset} {r.dt}" for r in landing if not r.objects)

    for dataset, schema in ((GRADES, schemas.LMS_GRADES), (ATTENDANCE, schemas.LMS_ATTENDANCE)):
        rows = staged.where((F.col("dataset") == F.lit(dataset)) & F.col("landed")).select(*schema.fieldNames())
        overwrite_partitions(rows, f"{root}/{dataset}", ["dt"])
    bad = staged.where("quarantined").select("response_id", "quarantined")
    statuses = counted.join(bad, "response_id", "left").withColumns(
        {"quarantined": F.coalesce("quarantined", F.lit(False)), "body": F.when(F.col("quarantined"), F.col("body"))}
    )
    overwrite_partitions(statuses.select(*QUARANTINE_SCHEMA.fieldNames()), f"{root}/quarantine", ["dt"])
    for dataset in sorted({r.dataset for r in landing}):
        expected = days.where(F.col("dataset") == F.lit(dataset))
        missing = landed_file_report(spark, f"{root}/{dataset}", expected).where("NOT success").collect()
        _require_rows(f"{dataset} {r.dt}" for r in missing)
    return summary


def _require_rows(empty: Iterable[str]) -> None:
    names = sorted(empty)
    if names:
        raise LandingError("no rows landed for: " + ", ".join(names))


def shard_coverage(responses: DataFrame) -> DataFrame:
    """For every LMS endpoint and every day, how its fetch went.

    ``outcome`` is ``not_asked``, ``failed`` (no successful attempt),
    ``quarantined`` (the counted body is not a JSON array), ``empty`` or
    ``landed``.
    """
    known = responses.where(dataset_of(F.col("endpoint")).isNotNull())
    tries = known.groupBy("endpoint", "dt").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "response_id", "http_status")).getField("http_status").alias("last_status"),
    )
    items = J.array_elements(J.parse("body"))
    counted = (
        counted_responses(known)
        .select("endpoint", "dt", F.explode(F.array(items)).alias("_items"))
        .select(
            "endpoint",
            "dt",
            F.lit(True).alias("answered"),
            F.size(F.filter("_items", J.is_object)).cast("bigint").alias("objects"),
            F.col("_items").isNull().alias("quarantined"),
        )
    )
    days = [r.dt for r in known.select("dt").distinct().collect()]
    every = F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>")).alias("dt")
    outcome = (
        F.when(F.col("attempts").isNull(), "not_asked")
        .when(F.col("answered").isNull(), "failed")
        .when(F.col("quarantined"), "quarantined")
        .when(F.col("objects") == 0, "empty")
        .otherwise("landed")
    )
    none = F.lit(0).cast("bigint")
    return (
        known.select("endpoint").distinct().select("endpoint", every)
        .join(tries, ["endpoint", "dt"], "left")
        .join(counted, ["endpoint", "dt"], "left")
        .select(
            "endpoint",
            "dt",
            F.coalesce("attempts", none).alias("attempts"),
            "last_status",
            F.when(F.col("objects") > 0, F.col("objects")).otherwise(none).alias("objects"),
            outcome.alias("outcome"),
        )
    )


def require_coverage(report: DataFrame) -> None:
    """Raise ``LandingError`` that names the endpoints and days a coverage report finds missing."""
    missing = report.where(F.col("outcome").isin("not_asked", "failed", "quarantined"))
    _require_rows(f"{r.endpoint} {r.dt} ({r.outcome})" for r in missing.collect())


def landed_file_report(spark: SparkSession, table_path: str, days: DataFrame) -> DataFrame:
    """Per expected day (a ``dt`` column), the landed Parquet files and whether any is non-empty.

    Only file paths and sizes are listed (``binaryFile`` with the content
    column pruned); a day without a non-empty file fails.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(table_path)
        .select(F.regexp_extract("path", r"dt=(\d{4}-\d{2}-\d{2})", 1).alias("_day"), "length")
        # A file outside any dt= folder has no day and belongs to no expected day.
        .select(F.when(F.col("_day") != "", F.col("_day").try_cast("date")).alias("dt"), "length")
    )
    per_day = files.groupBy("dt").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("length") > 0).alias("non_empty")
    )
    return (
        days.select("dt").distinct()
        .join(per_day, "dt", "left")
        .select(
            "dt",
            F.coalesce("files", F.lit(0).cast("bigint")).alias("files"),
            (F.coalesce("non_empty", F.lit(0).cast("bigint")) > 0).alias("success"),
        )
    )


# --------------------------------------------------------------------------- jobs


def run_parse_grade_payloads(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return parse_payloads(read_input(spark, root, "lms_responses"), GRADES)


def run_parse_attendance_payloads(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return parse_payloads(read_input(spark, root, "lms_responses"), ATTENDANCE)


def run_ingest_lms_day(spark: SparkSession, root: str) -> DataFrame:
    """Land every response day into a fresh raw area and return the landing summary."""
    use_utc(spark)
    return land_days(spark, read_input(spark, root, "lms_responses"), f"{run_dir(spark, 'ingest_lms_day')}/raw")


def run_lms_shard_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every LMS endpoint and day in the responses."""
    use_utc(spark)
    return shard_coverage(read_input(spark, root, "lms_responses"))
