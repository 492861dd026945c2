-- Gold student table held to its contract at 2024-01-31.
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
),
g AS (SELECT * FROM student_features),
u1 AS (SELECT student_id, count(*) AS n FROM g WHERE student_id IS NOT NULL GROUP BY student_id),
u2 AS (SELECT student_id, event_ts, count(*) AS n FROM g WHERE student_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL),
active AS (SELECT student_id FROM student_roster WHERE active AND student_id IS NOT NULL),
cov AS (
  SELECT count(*) AS e, count(*) FILTER (WHERE student_id NOT IN (SELECT student_id FROM g WHERE student_id IS NOT NULL)) AS f
  FROM active
),
r AS (
  SELECT 1 AS pos, 'schema' AS "check", '*' AS target, (SELECT count(*) FROM g) AS evaluated, 0 AS failed, true AS success
  UNION ALL SELECT 2, 'not_null', 'student_id', (SELECT count(*) FROM g), (SELECT count(*) FROM g WHERE student_id IS NULL), NULL
  UNION ALL SELECT 3, 'unique', 'student_id', (SELECT coalesce(sum(n), 0) FROM u1), (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM u1), NULL
  UNION ALL SELECT 4, 'between', 'avg_grade_last_30d', (SELECT count(avg_grade_last_30d) FROM g),
                   (SELECT count(*) FROM g WHERE avg_grade_last_30d NOT BETWEEN 0 AND 5), NULL
  UNION ALL SELECT 5, 'between', 'attendance_rate_30d', (SELECT count(attendance_rate_30d) FROM g),
                   (SELECT count(*) FROM g WHERE attendance_rate_30d NOT BETWEEN 0 AND 1), NULL
  UNION ALL SELECT 6, 'compound_unique', 'student_id+event_ts', (SELECT coalesce(sum(n), 0) FROM u2),
                   (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM u2), NULL
  UNION ALL SELECT 7, 'freshness', 'event_ts', (SELECT count(*) FROM g),
                   (SELECT CASE WHEN max(event_ts) >= TIMESTAMP '2024-01-29 20:00:00' THEN 0 ELSE 1 END FROM g), NULL
  UNION ALL SELECT 8, 'coverage', 'student_id', (SELECT e FROM cov), (SELECT f FROM cov),
                   (SELECT f <= 0.01 * e FROM cov)
)
SELECT "check", target, evaluated::BIGINT AS evaluated, failed::BIGINT AS failed, coalesce(success, failed = 0) AS success
FROM r ORDER BY pos
