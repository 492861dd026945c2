-- Six expectations for every landed grades day.
WITH d AS (
  SELECT dt, count(*) AS n_rows, count(*) FILTER (WHERE grade_id IS NULL) AS grade_id_nulls,
         count(grade) AS grades, count(*) FILTER (WHERE grade NOT IN (2, 3, 4, 5)) AS grades_bad,
         count(*) FILTER (WHERE student_id IS NULL) AS student_nulls, count(*) FILTER (WHERE course_id IS NULL) AS course_nulls
  FROM lms_grades GROUP BY dt
),
u AS (SELECT dt, grade_id, count(*) AS n FROM lms_grades WHERE grade_id IS NOT NULL GROUP BY dt, grade_id),
us AS (SELECT dt, sum(n) AS e, sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS f FROM u GROUP BY dt),
r AS (
  SELECT dt, 1 AS pos, 'not_null' AS "check", 'grade_id' AS target, n_rows AS evaluated, grade_id_nulls AS failed FROM d
  UNION ALL SELECT d.dt, 2, 'unique', 'grade_id', coalesce(us.e, 0), coalesce(us.f, 0) FROM d LEFT JOIN us USING (dt)
  UNION ALL SELECT dt, 3, 'in_set', 'grade', grades, grades_bad FROM d
  UNION ALL SELECT dt, 4, 'row_count_between', '*', n_rows, CASE WHEN n_rows BETWEEN 100 AND 100000 THEN 0 ELSE n_rows END FROM d
  UNION ALL SELECT dt, 5, 'not_null', 'student_id', n_rows, student_nulls FROM d
  UNION ALL SELECT dt, 6, 'not_null', 'course_id', n_rows, course_nulls FROM d
)
SELECT dt, "check", target, evaluated::BIGINT AS evaluated, failed::BIGINT AS failed, failed = 0 AS success FROM r ORDER BY dt, pos
