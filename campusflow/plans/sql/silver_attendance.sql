-- Typed attendance marks with their UTC event date.
WITH attendance AS (
  SELECT student_id, course_id,
         CASE WHEN regexp_full_match(session_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(session_dt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS session_dt,
         attended, dt
  FROM lms_attendance
)
SELECT student_id, course_id, session_dt, attended, dt, CAST(session_dt AS DATE) AS event_date FROM attendance
