"""Academic curation: raw LMS grades and attendance to silver and gold tables.

Raw grades are typed (``normalize_grades``), reduced to one row per grade id
and restricted to the 2..5 scale (``silver_grades``); attendance marks are
typed (``silver_attendance``).  The gold ``student_features`` snapshot holds,
per student, the 30-day grade average and count, the attendance rate and a
dropout-risk score.  ``feature_backfill`` rebuilds one snapshot per day so
point-in-time retrieval has history, and the remaining functions compute the
product sheet's extra metrics (semester average, submission rate, late work).

Each ``run_*`` function reads the campus tables under ``root`` and returns the
job's result; the jobs that maintain tables write them under a fresh folder of
the shared checkpoint location and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions.scoring import LOW_ATTENDANCE_THRESHOLD, dropout_risk
from campusflow.functions.timestamps import (
    DEFAULT_AS_OF,
    instant,
    parse_instant,
    since,
    utc_date,
)
from campusflow.operators.dedup import keep_greatest
from campusflow.operators.merge import full_merge, merge_by_key
from campusflow.session import run_dir, use_utc
from campusflow.sources import schemas
from campusflow.sources.tables import overwrite_partitions, read_back, read_input
from campusflow.sources.versioned import VersionedTable

WINDOW_30D = timedelta(days=30)
# Survivor order for repeated grade ids: latest landing day, latest grading
# time, highest grade, then greatest ids (all descending, NULLs last).
GRADE_SURVIVOR_ORDER = ["dt", "graded_at", "grade", "student_id", "course_id"]
# Students with this dropout-risk score or more need attention.
AT_RISK = 0.6
VALID_GRADE_MIN = 2
VALID_GRADE_MAX = 5
# The autumn semester used by the product sheet's semester average.
SEMESTER_START = datetime(2023, 9, 1, tzinfo=timezone.utc)
SEMESTER_END = datetime(2024, 2, 1, tzinfo=timezone.utc)
# Daily gold snapshots rebuilt by the backfill.
BACKFILL_FIRST_DAY = datetime(2024, 1, 2, tzinfo=timezone.utc)
BACKFILL_LAST_DAY = datetime(2024, 1, 31, tzinfo=timezone.utc)

_INT32_MIN = -(2**31)
_INT32_MAX = 2**31 - 1


# --------------------------------------------------------------------------- silver


def normalize_grades(raw: DataFrame) -> DataFrame:
    """Type raw grades without dropping anything.

    ``grade`` becomes a 32-bit integer (NULL when the raw value does not fit),
    ``graded_at`` the UTC instant of its ISO-8601 text (NULL when unparseable)
    and ``event_date`` its UTC date.  Identifiers and ``dt`` pass through as-is.
    """
    g = F.col("grade")
    graded_at = parse_instant("graded_at")
    return raw.select(
        "grade_id",
        "student_id",
        "course_id",
        F.when(g.between(_INT32_MIN, _INT32_MAX), g.cast("int")).alias("grade"),
        graded_at.alias("graded_at"),
        "dt",
        utc_date(graded_at).alias("event_date"),
    )


def _valid_grade(df: DataFrame) -> DataFrame:
    return df.where(F.col("grade").between(VALID_GRADE_MIN, VALID_GRADE_MAX))


def silver_grades(raw: DataFrame) -> DataFrame:
    """Typed grades, one row per grade id (latest delivery wins), then grades 2..5 only.

    Deduplicating before filtering means an id whose latest delivery is out of
    range disappears even if an older delivery was valid - the cleaning job's
    order.  NULL grade ids form one group.
    """
    return _valid_grade(keep_greatest(normalize_grades(raw), ["grade_id"], GRADE_SURVIVOR_ORDER))


def valid_grades(raw: DataFrame) -> DataFrame:
    """Typed grades filtered to 2..5 first, then one row per grade id.

    The opposite order to ``silver_grades``: an id with one valid and one
    invalid delivery keeps its valid row, so its ids are a superset.
    """
    return keep_greatest(_valid_grade(normalize_grades(raw)), ["grade_id"], GRADE_SURVIVOR_ORDER)


def silver_attendance(raw: DataFrame) -> DataFrame:
    """Type attendance marks; every row is kept (marks carry no id)."""
    session_dt = parse_instant("session_dt")
    return raw.select(
        "student_id",
        "course_id",
        session_dt.alias("session_dt"),
        "attended",
        "dt",
        utc_date(session_dt).alias("event_date"),
    )


def grade_changes(raw: DataFrame) -> DataFrame:
    """Every grade that a later landing day changed, next to what it was before.

    One row stands for a grade id and day, chosen as for the silver table.  NULL
    is a grade like any other here.
    """
    typed = normalize_grades(raw).where(F.col("grade_id").isNotNull())
    daily = keep_greatest(typed, ["grade_id", "dt"], GRADE_SURVIVOR_ORDER)
    earlier = Window.partitionBy("grade_id").orderBy("dt")
    return (
        daily.withColumns({"previous_dt": F.lag("dt").over(earlier), "previous_grade": F.lag("grade").over(earlier)})
        .where(F.col("previous_dt").isNotNull() & ~F.col("grade").eqNullSafe(F.col("previous_grade")))
        .select("grade_id", "dt", "student_id", "course_id", "previous_dt", "previous_grade", "grade")
    )


def faculty_risk(roster: DataFrame, features: DataFrame) -> DataFrame:
    """Active students, mean grade and attendance and students at risk, per cohort, per faculty and over all."""
    students = roster.where("active").join(features, "student_id", "left")
    level = F.element_at(F.array(F.lit("cohort"), F.lit("faculty"), F.lit(None), F.lit("all")), F.grouping_id().cast("int") + 1)
    return students.groupingSets(
        [["faculty", "cohort_year"], ["faculty"], []], "faculty", "cohort_year"
    ).agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("students"),
        F.avg("avg_grade_last_30d").alias("mean_grade"),
        F.avg("attendance_rate_30d").alias("mean_attendance"),
        F.count_if(F.col("risk_score") >= AT_RISK).alias("at_risk"),
    ).select("level", "faculty", "cohort_year", "students", "mean_grade", "mean_attendance", "at_risk")


def stage_counts(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Row counts before (``raw``) and after (``silver``) cleaning, one row each."""
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("raw").alias("stage"), "row_count"
    ).unionByName(
        silver.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("silver").alias("stage"), "row_count")
    )


# --------------------------------------------------------------------------- gold


def _date_bound(date_col: str, as_of: datetime, span: timedelta) -> F.Column:
    """``date_col >= UTC date of (as_of - span)``: a partition filter implied by the time filter."""
    return F.col(date_col) >= F.lit((as_of - span).astimezone(timezone.utc).date())


def grade_stats(
    silver: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = WINDOW_30D, until: datetime | None = None
) -> DataFrame:
    """Per student, mean and number of silver grades graded at or after ``as_of - span``.

    The matching ``event_date`` bound adds nothing logically (it is the date
    of ``graded_at``) but lets a scan of the date-partitioned silver table skip
    every older partition.
    """
    return (
        silver.where(since("graded_at", as_of, span, until) & _date_bound("event_date", as_of, span))
        .groupBy("student_id")
        .agg(
            F.avg("grade").alias("avg_grade_last_30d"),
            F.count(F.lit(1)).alias("grades_count_30d"),
        )
    )


def attendance_rate(
    attendance: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = WINDOW_30D, until: datetime | None = None
) -> DataFrame:
    """Per student, the share of attended sessions since ``as_of - span``.

    Repeated marks count each time; a NULL ``attended`` is ignored, and a
    student whose counted marks are all NULL gets a NULL rate.
    """
    return (
        attendance.where(since("session_dt", as_of, span, until) & _date_bound("event_date", as_of, span))
        .groupBy("student_id")
        .agg(F.avg(F.col("attended").cast("int")).alias("attendance_rate_30d"))
    )


def attendance_by_course(
    attendance: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = WINDOW_30D
) -> DataFrame:
    """Per course: marks, attendance rate, students and students below the attendance threshold.

    Counted marks are those since ``as_of - span``; a student's own rate in the
    course decides whether they are below ``LOW_ATTENDANCE_THRESHOLD`` (a NULL
    rate is not below).  Marks are first reduced per (course, student), so a
    very large course is combined on the map side.  NULL courses form one group.
    """
    recent = attendance.where(since("session_dt", as_of, span) & _date_bound("event_date", as_of, span))
    per_student = recent.groupBy("course_id", "student_id").agg(
        F.count(F.lit(1)).alias("_marks"),
        F.sum(F.col("attended").cast("int")).alias("_attended"),
        F.count("attended").alias("_known"),
    )
    own_rate = F.try_divide(F.col("_attended"), F.col("_known"))
    return per_student.groupBy("course_id").agg(
        F.sum("_marks").alias("marks"),
        F.try_divide(F.sum("_attended"), F.sum("_known")).alias("attendance_rate_30d"),
        F.count("student_id").alias("students"),
        F.count_if(F.col("student_id").isNotNull() & (own_rate < LOW_ATTENDANCE_THRESHOLD)).alias(
            "students_below_threshold"
        ),
    )


def student_features(
    silver: DataFrame, attendance: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The gold snapshot: 30-day grade stats and attendance merged per student, plus risk.

    A student present on one side only gets NULLs for the other (a NULL count,
    not 0).  Both aggregates are hash-partitioned on ``student_id``, so the full
    join reuses that partitioning.
    """
    merged = full_merge(grade_stats(silver, as_of), attendance_rate(attendance, as_of), "student_id")
    return merged.select(
        "student_id",
        "avg_grade_last_30d",
        "grades_count_30d",
        "attendance_rate_30d",
        dropout_risk("avg_grade_last_30d", "attendance_rate_30d").alias("risk_score"),
        instant(as_of).alias("event_ts"),
    )


def student_feature_view(features: DataFrame) -> DataFrame:
    """The gold table as the served student feature view: scores narrowed to 32-bit floats."""
    return features.select(
        "student_id",
        "event_ts",
        F.col("avg_grade_last_30d").cast("float").alias("avg_grade_last_30d"),
        F.col("attendance_rate_30d").cast("float").alias("attendance_rate_30d"),
        "grades_count_30d",
        F.col("risk_score").cast("float").alias("risk_score"),
    )


def academic_summary(features: DataFrame) -> DataFrame:
    """Dashboard headline: student count, mean grade and mean attendance, students weighted equally."""
    known = features.where(F.col("student_id").isNotNull())
    return known.agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("avg_grade_last_30d").alias("mean_grade"),
        F.avg("attendance_rate_30d").alias("mean_attendance"),
    )


# --------------------------------------------------------------------------- history


def _daily_window_rows(
    daily: DataFrame, day_col: str, first_day: datetime, last_day: datetime, window_days: int
) -> DataFrame:
    """Spread per-day partial aggregates to every snapshot day whose window holds them.

    A snapshot at midnight D covers event times in ``[D - window, D)``, that is
    the event days ``D - window .. D - 1``; so an event day d feeds the
    snapshots ``d + 1 .. d + window`` within the requested range.
    """
    lo = F.greatest(F.date_add(F.col(day_col), 1), F.lit(first_day.date()))
    hi = F.least(F.date_add(F.col(day_col), window_days), F.lit(last_day.date()))
    return daily.withColumn(
        "snapshot_date", F.explode(F.when(lo <= hi, F.sequence(lo, hi)))
    ).drop(day_col)


def feature_backfill(
    silver: DataFrame,
    attendance: DataFrame,
    first_day: datetime = BACKFILL_FIRST_DAY,
    last_day: datetime = BACKFILL_LAST_DAY,
    window_days: int = 30,
) -> DataFrame:
    """One gold snapshot per day D (00:00 UTC), each over the window ``[D - 30 days, D)``.

    Instead of recomputing 30 snapshots, rows are first reduced to per
    (student, event day) partial sums - which also shrinks a very active
    student to one row per day - and each partial is then added to the
    snapshots whose window contains its day.  The result is one row per
    (student_id, event_ts), with NULL-student groups kept apart per side as in
    ``student_features``.
    """
    lower = first_day - timedelta(days=window_days)
    g_daily = (
        silver.where((F.col("graded_at") >= instant(lower)) & (F.col("graded_at") < instant(last_day)))
        .groupBy("student_id", utc_date("graded_at").alias("day"))
        .agg(F.sum("grade").alias("g_sum"), F.count(F.lit(1)).alias("g_n"))
    )
    a_daily = (
        attendance.where((F.col("session_dt") >= instant(lower)) & (F.col("session_dt") < instant(last_day)))
        .groupBy("student_id", utc_date("session_dt").alias("day"))
        .agg(
            F.sum(F.col("attended").cast("int")).alias("a_sum"),
            F.count("attended").alias("a_n"),
        )
    )
    # Dealing the few daily rows by student spares a shuffle of the many that they are spread to.
    # The number of parts is given, as small parts that grow like this must not be put together.
    parts = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    daily = g_daily.withColumn("side", F.lit("grades")).unionByName(
        a_daily.withColumn("side", F.lit("attendance")), allowMissingColumns=True
    ).repartition(parts, "student_id")
    null_side = F.when(F.col("student_id").isNull(), F.col("side")).alias("null_side")
    merged = (
        _daily_window_rows(daily, "day", first_day, last_day, window_days)
        .groupBy("student_id", "snapshot_date", null_side)
        .agg(
            (F.sum("g_sum").cast("double") / F.sum("g_n")).alias("avg_grade_last_30d"),
            F.sum("g_n").alias("grades_count_30d"),
            F.when(F.sum("a_n") > 0, F.sum("a_sum").cast("double") / F.sum("a_n")).alias("attendance_rate_30d"),
        )
    )
    return merged.select(
        "student_id",
        "avg_grade_last_30d",
        "grades_count_30d",
        "attendance_rate_30d",
        dropout_risk("avg_grade_last_30d", "attendance_rate_30d").alias("risk_score"),
        F.to_timestamp(F.col("snapshot_date")).alias("event_ts"),
    )


# --------------------------------------------------------------------------- product sheet


def semester_average(
    silver: DataFrame, start: datetime = SEMESTER_START, end: datetime = SEMESTER_END
) -> DataFrame:
    """Per student, the mean silver grade graded in ``[start, end)``."""
    ts = F.col("graded_at")
    return (
        silver.where((ts >= instant(start)) & (ts < instant(end)))
        .groupBy("student_id")
        .agg(F.avg("grade").alias("avg_grade_last_semester"), F.count(F.lit(1)).alias("grades"))
    )


def work_items(assignments: DataFrame) -> DataFrame:
    """One row per (student_id, work_id): earliest due time and first submission.

    Repeated rows and resubmissions collapse into one item.
    """
    return assignments.groupBy("student_id", "work_id").agg(
        F.min("due_at").alias("due_at"), F.min("submitted_at").alias("first_submitted_at")
    )


def submission_rate(assignments: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per student, the share of work due by ``as_of`` that was first submitted by then."""
    now = instant(as_of)
    due = work_items(assignments).where(F.col("due_at") <= now)
    return (
        due.groupBy("student_id")
        .agg(
            F.count(F.lit(1)).alias("due_items"),
            F.count_if(F.col("first_submitted_at") <= now).alias("submitted_items"),
        )
        .withColumn(
            "assignments_submitted_rate", F.col("submitted_items").cast("double") / F.col("due_items")
        )
    )


def late_submissions(
    assignments: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = WINDOW_30D
) -> DataFrame:
    """Per student, work items first submitted after their deadline since ``as_of - span``.

    Only the first submission decides, so a resubmission never makes an
    on-time item late.  Every student with work gets a row (0 when none late).
    """
    first = F.col("first_submitted_at")
    late = (first > F.col("due_at")) & since(first, as_of, span)
    return work_items(assignments).groupBy("student_id").agg(
        F.count_if(late).cast("int").alias("late_submissions_count_30d")
    )


def coursework_stats(
    assignments: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = WINDOW_30D
) -> DataFrame:
    """Per student with work: the submission rate of work due by ``as_of`` and the late count.

    One aggregation over the work items gives both product-sheet metrics; the
    rate is NULL for a student with nothing due yet.
    """
    now = instant(as_of)
    first, due = F.col("first_submitted_at"), F.col("due_at")
    is_due = due <= now
    late = (first > due) & since(first, as_of, span)
    stats = work_items(assignments).groupBy("student_id").agg(
        F.count_if(is_due).alias("_due"),
        F.count_if(is_due & (first <= now)).alias("_submitted"),
        F.count_if(late).cast("int").alias("late_submissions_count_30d"),
    )
    return stats.select(
        "student_id",
        F.when(F.col("_due") > 0, F.col("_submitted").cast("double") / F.col("_due")).alias(
            "assignments_submitted_rate"
        ),
        "late_submissions_count_30d",
    )


def extended_student_features(
    silver: DataFrame,
    attendance: DataFrame,
    assignments: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    semester: tuple[datetime, datetime] = (SEMESTER_START, SEMESTER_END),
) -> DataFrame:
    """The product sheet's gold version: semester average, attendance, submissions, late work, risk.

    The per-student aggregates (semester grades, attendance, coursework) are
    merged with one shuffle (see ``merge_by_key``); rows with a NULL student id
    are left out.
    """
    merged = merge_by_key(
        [
            semester_average(silver, *semester).select("student_id", "avg_grade_last_semester"),
            attendance_rate(attendance, as_of),
            coursework_stats(assignments, as_of),
        ],
        "student_id",
    )
    return merged.select(
        "student_id",
        "avg_grade_last_semester",
        "attendance_rate_30d",
        "assignments_submitted_rate",
        "late_submissions_count_30d",
        dropout_risk("avg_grade_last_semester", "attendance_rate_30d").alias("risk_score"),
        instant(as_of).alias("event_ts"),
    )


# --------------------------------------------------------------------------- writers


def silver_grades_table(spark: SparkSession, root: str) -> VersionedTable:
    """The silver grades table under ``root`` (partitioned by ``event_date``)."""
    return VersionedTable(spark, root, schemas.SILVER_GRADES)


def silver_attendance_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, schemas.SILVER_ATTENDANCE)


def gold_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, schemas.STUDENT_FEATURES)


def write_silver_grades(raw: DataFrame, table: VersionedTable) -> dict[str, int]:
    """Replace the whole silver grades table (new version, partitioned by ``event_date``).

    Raw and silver row counts are observed during the write itself, so the
    raw input is scanned once, and appended to ``<table>/_stage_counts`` with
    the version they belong to.
    """
    raw_obs, silver_obs = Observation("raw_grades"), Observation("silver_grades")
    counted_raw = raw.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    silver = silver_grades(counted_raw).observe(silver_obs, F.count(F.lit(1)).alias("rows"))
    version = table.commit(silver, partition_by=("event_date",))
    counts = {"raw": raw_obs.get["rows"], "silver": silver_obs.get["rows"]}
    log = table.spark.createDataFrame(
        [(stage, n, version.version) for stage, n in counts.items()],
        "stage STRING, row_count BIGINT, version BIGINT",
    )
    log.coalesce(1).write.mode("append").parquet(f"{table.root}/_stage_counts")
    return counts


def write_silver_attendance(raw: DataFrame, table: VersionedTable) -> None:
    """Replace the whole silver attendance table (new version, partitioned by ``event_date``)."""
    table.commit(silver_attendance(raw), partition_by=("event_date",))


def write_gold_snapshot(features: DataFrame, table: VersionedTable) -> None:
    """Replace the unpartitioned gold snapshot table (new version)."""
    table.commit(features)


def write_backfill(history: DataFrame, path: str) -> None:
    """Write each day's snapshot under its own date, replacing only the dates present."""
    overwrite_partitions(
        history.withColumn("snapshot_date", F.to_date("event_ts")), path, ["snapshot_date"]
    )


# --------------------------------------------------------------------------- jobs


def _grades(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "lms_grades")


def _attendance(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "lms_attendance")


def run_normalize_grades(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return normalize_grades(_grades(spark, root))


def run_silver_grades(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the silver grades table; return it as read back."""
    use_utc(spark)
    table = silver_grades_table(spark, f"{run_dir(spark, 'silver_grades')}/silver/grades")
    write_silver_grades(_grades(spark, root), table)
    return table.read()


def run_valid_grades(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return valid_grades(_grades(spark, root))


def run_silver_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the silver attendance table; return it as read back."""
    use_utc(spark)
    table = silver_attendance_table(spark, f"{run_dir(spark, 'silver_attendance')}/silver/attendance")
    write_silver_attendance(_attendance(spark, root), table)
    return table.read()


def run_cleaning_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    raw = _grades(spark, root)
    return stage_counts(raw, silver_grades(raw))


def run_grade_stats_30d(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return grade_stats(silver_grades(_grades(spark, root)), as_of)


def run_attendance_rate_30d(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return attendance_rate(silver_attendance(_attendance(spark, root)), as_of)


def run_attendance_by_course_30d(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return attendance_by_course(silver_attendance(_attendance(spark, root)), as_of)


def compute_student_features(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The gold snapshot computed from the raw tables under ``root`` (no write)."""
    use_utc(spark)
    return student_features(
        silver_grades(_grades(spark, root)), silver_attendance(_attendance(spark, root)), as_of
    )


def run_student_features(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Compute the gold snapshot, overwrite the gold table and return it as read back."""
    table = gold_table(spark, f"{run_dir(spark, 'student_features')}/gold/student_features")
    write_gold_snapshot(compute_student_features(spark, root, as_of), table)
    return table.read()


def run_grade_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of corrected marks."""
    use_utc(spark)
    return grade_changes(_grades(spark, root))


def run_faculty_risk_report(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The dean's-office report on marks, attendance and risk."""
    features = compute_student_features(spark, root, as_of)
    return faculty_risk(read_input(spark, root, "student_roster"), features)


def run_student_feature_view(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return student_feature_view(compute_student_features(spark, root, as_of))


def run_academic_summary(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return academic_summary(compute_student_features(spark, root, as_of))


def compute_feature_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Daily gold snapshots from the raw tables under ``root`` (no write)."""
    use_utc(spark)
    return feature_backfill(
        silver_grades(_grades(spark, root)), silver_attendance(_attendance(spark, root))
    )


def run_student_feature_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the daily snapshot history, one date folder per day, and return it as read back."""
    path = f"{run_dir(spark, 'student_feature_backfill')}/gold/student_features_daily"
    write_backfill(compute_feature_backfill(spark, root), path)
    return read_back(spark, path, schemas.STUDENT_FEATURES)


def run_semester_average(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return semester_average(silver_grades(_grades(spark, root)))


def run_submission_rate(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return submission_rate(read_input(spark, root, "assignment_work"), as_of)


def run_late_submissions_30d(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return late_submissions(read_input(spark, root, "assignment_work"), as_of)


def run_extended_student_features(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    use_utc(spark)
    return extended_student_features(
        silver_grades(_grades(spark, root)),
        silver_attendance(_attendance(spark, root)),
        read_input(spark, root, "assignment_work"),
        as_of,
    )
