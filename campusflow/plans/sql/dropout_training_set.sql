-- Each enrolled student on four Wednesdays: features known then, and whether they withdrew within a week.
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
entities AS (
  SELECT r.student_id, t AS entity_ts, coalesce(w.withdrawn_on <= t::DATE + 7, false) AS withdrew
  FROM student_roster r LEFT JOIN student_withdrawals w USING (student_id),
       generate_series(TIMESTAMP '2024-01-03 00:00:00', TIMESTAMP '2024-01-24 00:00:00', INTERVAL 7 DAY) g(t)
  WHERE w.withdrawn_on IS NULL OR w.withdrawn_on > t::DATE
),
m AS (
  SELECT e.student_id, e.entity_ts, h.*  EXCLUDE (student_id),
         row_number() OVER (PARTITION BY e.student_id, e.entity_ts ORDER BY h.event_ts DESC) AS rn
  FROM entities e JOIN history h
    ON h.student_id = e.student_id AND h.event_ts <= e.entity_ts AND h.event_ts >= e.entity_ts - INTERVAL 2 DAY
),
items AS (
  SELECT student_id, work_id, min(due_at) AT TIME ZONE 'UTC' AS due_at, min(submitted_at) AT TIME ZONE 'UTC' AS submitted_at
  FROM assignment_work GROUP BY student_id, work_id
),
rates AS (
  SELECT e.student_id, e.entity_ts, (count(*) FILTER (WHERE i.submitted_at <= e.entity_ts))::DOUBLE / count(*) AS rate
  FROM entities e JOIN items i ON i.student_id = e.student_id AND i.due_at <= e.entity_ts
  GROUP BY e.student_id, e.entity_ts
)
SELECT e.student_id, e.entity_ts AS snapshot_ts, m.avg_grade_last_30d, m.attendance_rate_30d, m.grades_count_30d, m.risk_score,
       r.rate AS assignments_submitted_rate, e.withdrew
FROM entities e
LEFT JOIN m ON m.student_id = e.student_id AND m.entity_ts = e.entity_ts AND m.rn = 1
LEFT JOIN rates r ON r.student_id = e.student_id AND r.entity_ts = e.entity_ts
