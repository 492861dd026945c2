-- Marks and attended sessions per student and course over all landed days.
SELECT student_id, course_id, count(*)::BIGINT AS sessions, (count(*) FILTER (WHERE attended))::BIGINT AS attended, max(dt) AS last_dt
FROM lms_attendance WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND dt IS NOT NULL
GROUP BY student_id, course_id
