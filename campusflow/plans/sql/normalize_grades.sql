-- Raw grades typed: 32-bit grade, UTC grading time and date, nothing dropped.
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
)
SELECT * FROM normalized
