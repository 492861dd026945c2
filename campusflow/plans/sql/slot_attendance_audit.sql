-- Per class, students marked present, seen in its room, both, and marked but never seen.
WITH marks AS (
  SELECT DISTINCT * FROM visit_events
  WHERE event_ts IS NOT NULL AND room_id IS NOT NULL AND event_type IN ('entered_classroom', 'left_classroom')
),
visits AS (
  SELECT visit_id, room_id,
         min(event_ts) FILTER (WHERE event_type = 'entered_classroom') AT TIME ZONE 'UTC' AS entered_at,
         max(event_ts) FILTER (WHERE event_type = 'left_classroom') AT TIME ZONE 'UTC' AS left_at
  FROM marks GROUP BY visit_id, room_id
  HAVING left_at > entered_at
),
slots AS (
  SELECT slot_id, room_id, course_id, slot_start AT TIME ZONE 'UTC' AS slot_start, slot_end AT TIME ZONE 'UTC' AS slot_end
  FROM room_timetable WHERE course_id IS NOT NULL
),
attendance AS (
  SELECT student_id, course_id,
         CASE WHEN regexp_full_match(session_dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(session_dt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS session_dt
  FROM lms_attendance WHERE attended AND student_id IS NOT NULL
),
marked AS (
  SELECT DISTINCT s.slot_id, a.student_id FROM slots s JOIN attendance a
    ON a.course_id = s.course_id AND a.session_dt >= s.slot_start AND a.session_dt < s.slot_end
),
present AS (
  SELECT DISTINCT s.slot_id, m.student_id
  FROM slots s
  JOIN visits v ON v.room_id = s.room_id AND v.entered_at < s.slot_end AND v.left_at > s.slot_start
  JOIN marks m ON m.visit_id = v.visit_id AND m.room_id = v.room_id
  WHERE m.student_id IS NOT NULL
),
students AS (
  SELECT slot_id, student_id, bool_or(marked) AS marked, bool_or(present) AS present
  FROM (SELECT *, true AS marked, false AS present FROM marked UNION ALL SELECT *, false, true FROM present)
  GROUP BY slot_id, student_id
)
SELECT s.slot_id, s.room_id, s.course_id, s.slot_start,
       count(*) FILTER (WHERE marked)::BIGINT AS marked, count(*) FILTER (WHERE present)::BIGINT AS present,
       count(*) FILTER (WHERE marked AND present)::BIGINT AS confirmed,
       count(*) FILTER (WHERE marked AND NOT present)::BIGINT AS unconfirmed
FROM slots s LEFT JOIN students USING (slot_id)
GROUP BY ALL
