-- People present per room and five minutes: at the start and at the fullest moment.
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
windows AS (
  SELECT v.room_id, v.entered_at, v.left_at, w AS event_time
  FROM visits v, generate_series(time_bucket(INTERVAL 5 MINUTE, v.entered_at), v.left_at - INTERVAL 1 MICROSECOND, INTERVAL 5 MINUTE) g(w)
),
-- A room is fullest at the start of a window or when somebody arrives.
moments AS (
  SELECT DISTINCT room_id, event_time, greatest(event_time, entered_at) AS moment FROM windows
),
present AS (
  SELECT m.room_id, m.event_time, m.moment, count(*) AS people
  FROM moments m JOIN windows w
    ON w.room_id = m.room_id AND w.event_time = m.event_time AND w.entered_at <= m.moment AND w.left_at > m.moment
  GROUP BY ALL
)
SELECT event_time, room_id,
       coalesce(max(people) FILTER (WHERE moment = event_time), 0)::BIGINT AS people_at_start, max(people)::BIGINT AS people_peak
FROM present GROUP BY event_time, room_id
