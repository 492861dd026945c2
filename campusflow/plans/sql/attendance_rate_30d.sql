-- Per student 30-day attendance rate at 2024-01-31.
WITH attendance AS (
  SELECT student_id, course_id,
         CASE WHEN regexp_full_match(session_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(session_dt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS session_dt,
         attended, dt
  FROM lms_attendance
),
attendance_rate AS (
  SELECT student_id, avg(CAST(attended AS INTEGER))::DOUBLE AS attendance_rate_30d
  FROM attendance WHERE session_dt >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY student_id
)
SELECT * FROM attendance_rate
