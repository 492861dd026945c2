"""Command-line runner for the batch jobs (for spark-submit or a scheduler).

    python -m campusflow student_features --root /data/campus --out /data/out/gold
    python -m campusflow top_rooms_30m --root /data/campus --out /data/out/top --as-of 2024-01-31T00:00:00+00:00
    python -m campusflow --list

The result is written to ``--out`` (Parquet by default); an existing path is
never replaced.  ``--as-of`` is passed to jobs that take it.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timezone

from campusflow.plans import academic, campus, features, ingestion, quality, risk_model

JOBS = {
    "normalize_grades": academic.run_normalize_grades,
    "silver_grades": academic.run_silver_grades,
    "valid_grades": academic.run_valid_grades,
    "silver_attendance": academic.run_silver_attendance,
    "cleaning_stage_counts": academic.run_cleaning_stage_counts,
    "grade_stats_30d": academic.run_grade_stats_30d,
    "attendance_rate_30d": academic.run_attendance_rate_30d,
    "student_features": academic.run_student_features,
    "student_feature_view": academic.run_student_feature_view,
    "academic_summary": academic.run_academic_summary,
    "student_feature_backfill": academic.run_student_feature_backfill,
    "semester_average": academic.run_semester_average,
    "submission_rate": academic.run_submission_rate,
    "late_submissions_30d": academic.run_late_submissions_30d,
    "extended_student_features": academic.run_extended_student_features,
    "attendance_by_course_30d": academic.run_attendance_by_course_30d,
    "decode_event_messages": campus.run_decode_event_messages,
    "encode_campus_events": campus.run_encode_campus_events,
    "event_window_counts": campus.run_event_window_counts,
    "room_entries_30m": campus.run_room_entries_30m,
    "top_rooms_30m": campus.run_top_rooms_30m,
    "activity_timeline_1h": campus.run_activity_timeline_1h,
    "room_utilization": campus.run_room_utilization,
    "engagement_score": campus.run_engagement_score,
    "room_visitors_approx": campus.run_room_visitors_approx,
    "event_quality_by_day": campus.run_event_quality_by_day,
    "historical_features": features.run_historical_features,
    "scoring_features": features.run_scoring_features,
    "on_demand_transform": features.run_on_demand_transform,
    "python_transform": features.run_python_transform,
    "feature_service_v1": features.run_feature_service_v1,
    "feature_service_v2": features.run_feature_service_v2,
    "feature_service_v3": features.run_feature_service_v3,
    "materialize_incremental": features.run_materialize_incremental,
    "push_features": features.run_push_features,
    "online_lookup": features.run_online_lookup,
    "feature_logging": features.run_feature_logging,
    "student_historical_features": features.run_student_historical_features,
    "student_scoring_features": features.run_student_scoring_features,
    "latest_raw_partition": quality.run_latest_raw_partition,
    "raw_grades_suite": quality.run_raw_grades_suite,
    "grade_quality_by_day": quality.run_grade_quality_by_day,
    "student_features_contract": quality.run_student_features_contract,
    "parse_grade_payloads": ingestion.run_parse_grade_payloads,
    "parse_attendance_payloads": ingestion.run_parse_attendance_payloads,
    "ingest_lms_day": ingestion.run_ingest_lms_day,
    "lms_shard_coverage": ingestion.run_lms_shard_coverage,
    "grade_change_log": academic.run_grade_change_log,
    "faculty_risk_report": academic.run_faculty_risk_report,
    "training_features_after_push": features.run_training_features_after_push,
    "online_features_by_reference": features.run_online_features_by_reference,
    "dropout_risk_model": risk_model.run_dropout_risk_model,
}


def _parse_instant(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="campusflow", description="Run a campusflow batch job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), help="job to run")
    parser.add_argument("--root", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("--out", help="where to write the result (must not exist)")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--as-of", type=_parse_instant, help="the job's 'now', ISO-8601")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.root or not args.out:
        parser.error("--root and --out are required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"campusflow-{args.job}").getOrCreate()
    fn = JOBS[args.job]
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} does not take --as-of")
        kwargs["as_of"] = args.as_of
    fn(spark, args.root, **kwargs).write.format(args.format).mode("errorifexists").save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
