-- Dashboard headline over the gold table.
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
grade_stats AS (
  SELECT student_id, avg(grade)::DOUBLE AS avg_grade_last_30d, count(*)::BIGINT AS grades_count_30d
  FROM silver WHERE graded_at >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY student_id
),
attendance_rate AS (
  SELECT student_id, avg(CAST(attended AS INTEGER))::DOUBLE AS attendance_rate_30d
  FROM attendance WHERE session_dt >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY student_id
),
student_features AS (
  SELECT coalesce(g.student_id, a.student_id) AS student_id, g.avg_grade_last_30d, g.grades_count_30d,
         a.attendance_rate_30d,
         CASE WHEN g.avg_grade_last_30d < 3.0 THEN 0.8::DOUBLE WHEN a.attendance_rate_30d < 0.6 THEN 0.6::DOUBLE
              ELSE 0.2::DOUBLE END AS risk_score,
         TIMESTAMP '2024-01-31 00:00:00' AS event_ts
  FROM grade_stats g FULL OUTER JOIN attendance_rate a ON g.student_id = a.student_id
)
SELECT count(*)::BIGINT AS students, avg(avg_grade_last_30d)::DOUBLE AS mean_grade,
       avg(attendance_rate_30d)::DOUBLE AS mean_attendance
FROM student_features WHERE student_id IS NOT NULL
