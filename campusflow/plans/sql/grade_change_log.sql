-- Grades that a later landing day changed.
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
daily AS (
  SELECT * FROM normalized WHERE grade_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY grade_id, dt ORDER BY graded_at DESC NULLS LAST,
          grade DESC NULLS LAST, student_id DESC NULLS LAST, course_id DESC NULLS LAST) = 1
),
pairs AS (
  SELECT *, lag(dt) OVER w AS previous_dt, lag(grade) OVER w AS previous_grade
  FROM daily WINDOW w AS (PARTITION BY grade_id ORDER BY dt)
)
SELECT grade_id, dt, student_id, course_id, previous_dt, previous_grade, grade
FROM pairs WHERE previous_dt IS NOT NULL AND grade IS DISTINCT FROM previous_grade
