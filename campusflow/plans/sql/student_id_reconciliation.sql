-- Student ids that no roster row holds as written, and whom they mean.
WITH used AS (
  SELECT student_id, 'g' AS source FROM lms_grades UNION ALL SELECT student_id, 'a' FROM lms_attendance
  UNION ALL SELECT student_id, 'w' FROM assignment_work UNION ALL SELECT student_id, 'v' FROM visit_events
),
ids AS (
  SELECT student_id, count(*) FILTER (source = 'g')::BIGINT AS grades, count(*) FILTER (source = 'a')::BIGINT AS attendance_marks,
         count(*) FILTER (source = 'w')::BIGINT AS coursework, count(*) FILTER (source = 'v')::BIGINT AS visits
  FROM used WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student_roster) GROUP BY student_id
),
matches AS (
  SELECT i.student_id, count(r.student_id) AS found, min(r.student_id) AS roster_id
  FROM ids i LEFT JOIN student_roster r
    ON translate(trim(i.student_id, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(trim(r.student_id, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  GROUP BY i.student_id
)
SELECT student_id, CASE WHEN found = 1 THEN roster_id END AS roster_id,
       CASE WHEN found = 1 THEN 'respelled' WHEN found > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome,
       grades, attendance_marks, coursework, visits
FROM ids JOIN matches USING (student_id)
