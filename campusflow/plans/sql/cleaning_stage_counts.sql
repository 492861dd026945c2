-- Grade rows before and after cleaning.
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
)
SELECT 'raw' AS stage, count(*)::BIGINT AS row_count FROM lms_grades
UNION ALL
SELECT 'silver', count(*)::BIGINT FROM silver
