-- Runs of consecutive daily snapshots with the same dropout risk.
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
  SELECT student_id,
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
snapshots AS (
SELECT coalesce(g.student_id, a.student_id) AS student_id, g.avg_grade_last_30d, g.grades_count_30d,
       a.attendance_rate_30d,
       CASE WHEN g.avg_grade_last_30d < 3.0 THEN 0.8::DOUBLE WHEN a.attendance_rate_30d < 0.6 THEN 0.6::DOUBLE
            ELSE 0.2::DOUBLE END AS risk_score,
       coalesce(g.snap, a.snap) AS event_ts
FROM g FULL OUTER JOIN a ON g.student_id = a.student_id AND g.snap = a.snap
),
runs AS (
  SELECT *, CAST(event_ts AS DATE) - row_number() OVER (PARTITION BY student_id, risk_score ORDER BY event_ts)::INTEGER AS run
  FROM snapshots WHERE student_id IS NOT NULL
)
SELECT student_id, min(event_ts) AS valid_from,
       CASE WHEN max(event_ts) < TIMESTAMP '2024-01-31 00:00:00' THEN max(event_ts) + INTERVAL 1 DAY END AS valid_to, risk_score
FROM runs GROUP BY student_id, risk_score, run
