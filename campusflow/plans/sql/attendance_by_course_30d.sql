-- Per course over the 30 days before 2024-01-31: marks, attendance rate, students, students below 60%.
WITH attendance AS (
  SELECT student_id, course_id,
         CASE WHEN regexp_full_match(session_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(session_dt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS session_dt,
         attended
  FROM lms_attendance
),
per_student AS (
  SELECT course_id, student_id, count(*) AS marks, sum(CAST(attended AS INTEGER)) AS attended_n,
         count(attended) AS known
  FROM attendance WHERE session_dt >= TIMESTAMP '2024-01-01 00:00:00'
  GROUP BY course_id, student_id
)
SELECT course_id, sum(marks)::BIGINT AS marks, (sum(attended_n)::DOUBLE / sum(known)) AS attendance_rate_30d,
       count(student_id)::BIGINT AS students,
       count(*) FILTER (WHERE student_id IS NOT NULL AND attended_n::DOUBLE / known < 0.6)::BIGINT AS students_below_threshold
FROM per_student GROUP BY course_id
