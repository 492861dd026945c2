-- Product sheet gold version: semester average, attendance, submissions, late work and risk.
WITH typed AS (
  SELECT grade_id, student_id, course_id,
         CASE WHEN grade BETWEEN -2147483648 AND 2147483647 THEN CAST(grade AS INTEGER) END AS grade,
         CASE WHEN regexp_full_match(graded_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(graded_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS graded_at,
         dt
  FROM lms_grades
),
normalized AS (
  SELECT grade_id, student_id, course_id, grade, graded_at, dt, CAST(graded_at AS DATE) AS event_date FROM typed
),
silver AS (
  SELECT * FROM (
    SELECT * FROM normalized
    QUALIFY row_number() OVER (PARTITION BY grade_id ORDER BY dt DESC NULLS LAST, graded_at DESC NULLS LAST,
            grade DESC NULLS LAST, student_id DESC NULLS LAST, course_id DESC NULLS LAST) = 1
  ) WHERE grade BETWEEN 2 AND 5
),
attendance AS (
  SELECT student_id, course_id,
         CASE WHEN regexp_full_match(session_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(session_dt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS session_dt,
         attended, dt
  FROM lms_attendance
),
sem AS (
  SELECT student_id, avg(grade)::DOUBLE AS avg_grade_last_semester FROM silver
  WHERE graded_at >= TIMESTAMP '2023-09-01 00:00:00' AND graded_at < TIMESTAMP '2024-02-01 00:00:00'
  GROUP BY student_id
),
rate AS (
  SELECT student_id, avg(CAST(attended AS INTEGER))::DOUBLE AS attendance_rate_30d
  FROM attendance WHERE session_dt >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY student_id
),
items AS (
  SELECT student_id, work_id, min(due_at) AS due_at, min(submitted_at) AS first_submitted_at
  FROM assignment_work GROUP BY student_id, work_id
),
sub AS (
  SELECT student_id,
         (count(*) FILTER (WHERE first_submitted_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00'))::DOUBLE / count(*) AS assignments_submitted_rate
  FROM items WHERE due_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY student_id
),
late AS (
  SELECT student_id,
         (count(*) FILTER (WHERE first_submitted_at > due_at
                           AND first_submitted_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'))::INTEGER AS late_submissions_count_30d
  FROM items GROUP BY student_id
),
ids AS (
  SELECT student_id FROM sem UNION SELECT student_id FROM rate UNION SELECT student_id FROM sub
  UNION SELECT student_id FROM late
)
SELECT ids.student_id, sem.avg_grade_last_semester, rate.attendance_rate_30d, sub.assignments_submitted_rate,
       late.late_submissions_count_30d,
       CASE WHEN sem.avg_grade_last_semester < 3.0 THEN 0.8::DOUBLE WHEN rate.attendance_rate_30d < 0.6 THEN 0.6::DOUBLE
            ELSE 0.2::DOUBLE END AS risk_score,
       TIMESTAMP '2024-01-31 00:00:00' AS event_ts
FROM ids
LEFT JOIN sem ON sem.student_id = ids.student_id
LEFT JOIN rate ON rate.student_id = ids.student_id
LEFT JOIN sub ON sub.student_id = ids.student_id
LEFT JOIN late ON late.student_id = ids.student_id
WHERE ids.student_id IS NOT NULL
