"""Quality suites and LMS landing compared row for row with their plain-SQL statements."""

import pytest

from campusflow.plans import ingestion, quality
from tests.compare import assert_matches_sql
from tests.conftest import data_root

JOBS = {
    "latest_raw_partition": quality.run_latest_raw_partition,
    "raw_grades_suite": quality.run_raw_grades_suite,
    "grade_quality_by_day": quality.run_grade_quality_by_day,
    "student_features_contract": quality.run_student_features_contract,
    "parse_grade_payloads": ingestion.run_parse_grade_payloads,
    "parse_attendance_payloads": ingestion.run_parse_attendance_payloads,
    "ingest_lms_day": ingestion.run_ingest_lms_day,
    "lms_shard_coverage": ingestion.run_lms_shard_coverage,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, name, scale):
    root = data_root(scale)
    assert_matches_sql(JOBS[name](spark, root), root, name)
