-- Every mark with the student's features (2-day TTL), previous mark and last session in the course before it.
WITH typed AS (
  SELECT grade_id, student_id, course_id,
         CASE WHEN grade BETWEEN -2147483648 AND 2147483647 THEN CAST(grade AS INTEGER) END AS grade,
         CASE WHEN regexp_full_match(graded_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(graded_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS graded_at,
         dt
  FROM lms_grades
),
silver AS (
  SELECT * FROM (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY grade_id ORDER BY dt DESC NULLS LAST, graded_at DESC NULLS LAST,
            grade DESC NULLS LAST, student_id DESC NULLS LAST, course_id DESC NULLS LAST) = 1
  ) WHERE grade BETWEEN 2 AND 5
),
attendance AS (
  SELECT student_id, course_id,
         CASE WHEN regexp_full_match(session_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(session_dt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS session_dt,
         attended
  FROM lms_attendance
),
days AS (
  SELECT d AS snap FROM generate_series(TIMESTAMP '2024-01-02 00:00:00', TIMESTAMP '2024-01-31 00:00:00', INTERVAL 1 DAY) t(d)
),
g AS (
  SELECT s.student_id, d.snap, avg(s.grade)::DOUBLE AS avg_grade_last_30d, count(*)::BIGINT AS grades_count_30d
  FROM silver s JOIN days d ON s.graded_at >= d.snap - INTERVAL 30 DAY AND s.graded_at < d.snap
  GROUP BY s.student_id, d.snap
),
a AS (
  SELECT s.student_id, d.snap, avg(CAST(s.attended AS INTEGER))::DOUBLE AS attendance_rate_30d
  FROM attendance s JOIN days d ON s.session_dt >= d.snap - INTERVAL 30 DAY AND s.session_dt < d.snap
  GROUP BY s.student_id, d.snap
),
backfill AS (
SELECT coalesce(g.student_id, a.student_id) AS student_id, g.avg_grade_last_30d, g.grades_count_30d,
       a.attendance_rate_30d,
       CASE WHEN g.avg_grade_last_30d < 3.0 THEN 0.8::DOUBLE WHEN a.attendance_rate_30d < 0.6 THEN 0.6::DOUBLE
            ELSE 0.2::DOUBLE END AS risk_score,
       coalesce(g.snap, a.snap) AS event_ts
FROM g FULL OUTER JOIN a ON g.student_id = a.student_id AND g.snap = a.snap
),
history AS (
  SELECT student_id, event_ts, avg_grade_last_30d::FLOAT AS avg_grade_last_30d,
         attendance_rate_30d::FLOAT AS attendance_rate_30d, grades_count_30d, risk_score::FLOAT AS risk_score
  FROM backfill WHERE student_id IS NOT NULL
),
labels AS (
  SELECT grade_id, student_id, course_id, graded_at, grade FROM silver
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND graded_at IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER () AS n FROM labels),
features AS (
  SELECT l.n, h.avg_grade_last_30d, h.attendance_rate_30d
  FROM numbered l JOIN history h ON h.student_id = l.student_id
    AND h.event_ts <= l.graded_at AND h.event_ts >= l.graded_at - INTERVAL 2 DAY
  QUALIFY row_number() OVER (PARTITION BY l.n ORDER BY h.event_ts DESC) = 1
),
marks AS (
  SELECT l.n, p.grade AS previous_grade
  FROM numbered l JOIN silver p ON p.student_id = l.student_id AND p.course_id = l.course_id AND p.graded_at < l.graded_at
  QUALIFY row_number() OVER (PARTITION BY l.n ORDER BY p.graded_at DESC, p.grade DESC) = 1
),
sessions AS (
  SELECT l.n, a.attended AS previous_attended
  FROM numbered l JOIN attendance a ON a.student_id = l.student_id AND a.course_id = l.course_id AND a.session_dt < l.graded_at
  QUALIFY row_number() OVER (PARTITION BY l.n ORDER BY a.session_dt DESC, a.attended DESC NULLS LAST) = 1
)
SELECT grade_id, student_id, course_id, graded_at, grade, avg_grade_last_30d, attendance_rate_30d, previous_grade, previous_attended
FROM numbered LEFT JOIN features USING (n) LEFT JOIN marks USING (n) LEFT JOIN sessions USING (n)
