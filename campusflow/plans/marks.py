"""Training data for predicting marks: what was known about a student just before each mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.asof_views import AsOfView, asof_views
from campusflow.plans import academic
from campusflow.plans.features import STUDENT_FEATURES_V1
from campusflow.session import use_utc
from campusflow.sources.tables import read_input


def grade_training_set(grades: DataFrame, attendance: DataFrame, student_features: DataFrame) -> DataFrame:
    """Every mark with the student's features, previous mark and last session in the course at its time.

    ``grades`` and ``attendance`` are the silver tables, ``student_features`` the
    daily snapshots as served.
    """
    labels = grades.dropna(subset=["student_id", "course_id", "graded_at"])
    view, in_course = STUDENT_FEATURES_V1, ("student_id", "course_id")
    marks = grades.withColumn("previous_grade", F.col("grade"))
    sessions = attendance.withColumn("previous_attended", F.col("attended"))
    return asof_views(
        labels.select("grade_id", "student_id", "course_id", "graded_at", "grade"),
        "graded_at",
        [
            AsOfView(student_features, view.keys, view.timestamp, ("avg_grade_last_30d", "attendance_rate_30d"), view.ttl),
            AsOfView(marks, in_course, "graded_at", ("previous_grade",), strict=True),
            AsOfView(sessions, in_course, "session_dt", ("previous_attended",), strict=True),
        ],
    )


def run_grade_training_set(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return grade_training_set(
        academic.silver_grades(read_input(spark, root, "lms_grades")),
        academic.silver_attendance(read_input(spark, root, "lms_attendance")),
        academic.student_feature_view(academic.compute_feature_backfill(spark, root)),
    )
