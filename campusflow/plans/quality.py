"""Quality suites for raw grades and the gold student table.

``raw_grades_suite`` validates the newest landed grades day with six
expectations; ``grade_quality_by_day`` audits every landed day with the same
checks in one pass; ``student_features_contract`` holds the gold table to its
data-product contract (schema, keys, ranges, freshness and roster coverage).
Every suite reports all of its checks before the run is marked failed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.timestamps import DEFAULT_AS_OF
from campusflow.operators.quality import (
    Between,
    CompoundUnique,
    Coverage,
    Freshness,
    InSet,
    NotNull,
    RowCountBetween,
    SchemaIs,
    Unique,
    assert_passed,
    run_checks,
)
from campusflow.plans import academic
from campusflow.session import run_dir, use_utc
from campusflow.sources import schemas
from campusflow.sources.tables import read_input
from campusflow.sources.versioned import VersionedTable

# The six expectations on a landed raw grades batch.
RAW_GRADES_CHECKS = (
    NotNull("grade_id"),
    Unique(("grade_id",)),
    InSet("grade", (2, 3, 4, 5)),
    RowCountBetween(100, 100_000),
    NotNull("student_id"),
    NotNull("course_id"),
)
# Contract of the gold student table: bounds, freshness and roster coverage.
GRADE_RANGE = (0, 5)
RATE_RANGE = (0, 1)
MAX_AGE = timedelta(hours=28)
MIN_COVERAGE = 0.99


class EmptyTableError(RuntimeError):
    """Raised when a table that must hold a batch has no rows."""


def latest_partition(raw: DataFrame, column: str = "dt") -> DataFrame:
    """Rows of the newest ``column`` value, unchanged; fails on an empty table.

    The newest value is found first and then applied as a literal filter, so
    the scan of a ``dt``-partitioned table is pruned to that one day.
    """
    newest = raw.agg(F.max(column).alias("newest")).collect()[0].newest
    if newest is None:
        raise EmptyTableError("no landed rows to validate")
    return raw.where(F.col(column) == F.lit(newest))


def raw_grades_suite(raw: DataFrame) -> DataFrame:
    """The six expectations on the newest landed grades day."""
    return run_checks(latest_partition(raw), RAW_GRADES_CHECKS)


def grade_quality_by_day(raw: DataFrame) -> DataFrame:
    """The six expectations for every landed day, evaluated per ``dt`` in shared passes."""
    return run_checks(raw, RAW_GRADES_CHECKS, by=["dt"])


def student_features_checks(roster: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> tuple:
    """The gold table's contract checks, coverage measured against active roster students."""
    active = roster.where(F.col("active")).select("student_id")
    return (
        SchemaIs(schemas.STUDENT_FEATURES),
        NotNull("student_id"),
        Unique(("student_id",)),
        Between("avg_grade_last_30d", *GRADE_RANGE),
        Between("attendance_rate_30d", *RATE_RANGE),
        CompoundUnique(("student_id", "event_ts")),
        Freshness("event_ts", MAX_AGE, as_of),
        Coverage(active, "student_id", MIN_COVERAGE),
    )


def student_features_contract(gold: DataFrame, roster: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return run_checks(gold, student_features_checks(roster, as_of))


RUN_STATUS_SCHEMA = schemas.schema_of("suite STRING, recorded_at TIMESTAMP, passed BOOLEAN, failed_checks STRING")


def record_report(report: DataFrame, path: str, raise_on_failure: bool = False) -> DataFrame:
    """Persist a report, then mark the run passed or failed; optionally fail the job too.

    The report becomes a new version of the report table at ``path``, so every
    check is visible before anything fails.  One row per run is appended to
    ``<path>/_runs`` with the verdict and the failed checks, so a failed run is
    recorded even when the job is not asked to raise.
    """
    spark = report.sparkSession
    table = VersionedTable(spark, path, schemas.QUALITY_REPORT)
    written = table.read(table.commit(report.coalesce(1)))
    failed = (
        written.where(~F.col("success"))
        .agg(F.array_join(F.sort_array(F.collect_list(F.concat("check", F.lit("("), "target", F.lit(")")))), ", ").alias("failed_checks"))
    )
    status = failed.select(
        F.lit(path.rstrip("/").rsplit("/", 1)[-1]).alias("suite"),
        F.current_timestamp().alias("recorded_at"),
        (F.col("failed_checks") == F.lit("")).alias("passed"),
        F.when(F.col("failed_checks") != F.lit(""), F.col("failed_checks")).alias("failed_checks"),
    )
    status.write.mode("append").parquet(f"{path.rstrip('/')}/_runs")
    if raise_on_failure:
        assert_passed(written)
    return written


def run_statuses(spark: SparkSession, path: str) -> DataFrame:
    """The verdicts recorded for the report table at ``path``, one row per run."""
    return spark.read.schema(RUN_STATUS_SCHEMA).parquet(f"{path.rstrip('/')}/_runs")


# --------------------------------------------------------------------------- jobs


def run_latest_raw_partition(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return latest_partition(read_input(spark, root, "lms_grades"))


def run_raw_grades_suite(spark: SparkSession, root: str, raise_on_failure: bool = False) -> DataFrame:
    """Report the six checks on the newest grades day; with ``raise_on_failure`` then fail the run."""
    use_utc(spark)
    report = raw_grades_suite(read_input(spark, root, "lms_grades"))
    return record_report(report, f"{run_dir(spark, 'raw_grades_suite')}/report", raise_on_failure)


def run_grade_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return grade_quality_by_day(read_input(spark, root, "lms_grades"))


def run_student_features_contract(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, raise_on_failure: bool = False
) -> DataFrame:
    """Report the gold table's contract checks; with ``raise_on_failure`` then fail the run."""
    gold = academic.run_student_features(spark, root, as_of)  # written once, read by every check
    report = student_features_contract(gold, read_input(spark, root, "student_roster"), as_of)
    return record_report(report, f"{run_dir(spark, 'student_features_contract')}/report", raise_on_failure)
