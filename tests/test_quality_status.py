"""Suites report every check first, then record the verdict and optionally fail."""

import tempfile

import pytest

from campusflow.operators.quality import QualityError
from campusflow.plans import quality
from campusflow.sources.tables import read_input
from tests.conftest import data_root


def test_failed_suite_is_recorded_then_raises(spark):
    report = quality.raw_grades_suite(read_input(spark, data_root("odd"), "lms_grades"))
    path = tempfile.mkdtemp(prefix="campusflow-report-") + "/raw_grades_suite"
    with pytest.raises(QualityError):
        quality.record_report(report, path, raise_on_failure=True)
    stored = quality.VersionedTable(spark, path, quality.schemas.QUALITY_REPORT).read()
    assert stored.count() == 6
    (status,) = quality.run_statuses(spark, path).collect()
    assert status.passed is False and "unique(grade_id)" in status.failed_checks


def test_passing_suite_records_pass(spark):
    ok = spark.createDataFrame([(str(i), "s", "c", 4) for i in range(150)], "grade_id string, student_id string, course_id string, grade bigint")
    report = quality.run_checks(ok, quality.RAW_GRADES_CHECKS)
    path = tempfile.mkdtemp(prefix="campusflow-report-") + "/raw_grades_suite"
    quality.record_report(report, path, raise_on_failure=True)
    (status,) = quality.run_statuses(spark, path).collect()
    assert status.passed is True and status.failed_checks is None
