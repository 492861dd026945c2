-- Grade ids that an earlier day had landed too.
WITH days AS (SELECT grade_id, dt, count(*)::BIGINT AS copies FROM lms_grades WHERE grade_id IS NOT NULL GROUP BY ALL)
SELECT grade_id, dt, min(dt) OVER w AS first_dt, lag(dt) OVER w AS previous_dt, copies
FROM days WINDOW w AS (PARTITION BY grade_id ORDER BY dt)
QUALIFY previous_dt IS NOT NULL
