-- Per broker day: messages, valid, retried, NULL, corrupt, incomplete and unknown-type messages.
WITH decoded AS (
  SELECT topic_partition, msg_offset, payload, broker_ts AT TIME ZONE 'UTC' AS broker_ts,
         CASE WHEN json_valid(payload) THEN (CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END) END AS obj
  FROM event_messages
),
fields AS (
  SELECT *,
         CASE WHEN json_type(obj, '$.event_id') = 'VARCHAR' THEN obj->>'$.event_id' END AS event_id,
         CASE WHEN json_type(obj, '$.event_ts') = 'VARCHAR'
                   AND regexp_full_match(obj->>'$.event_ts', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(obj->>'$.event_ts' AS TIMESTAMPTZ) END AS event_ts,
         CASE WHEN json_type(obj, '$.event_type') = 'VARCHAR' THEN obj->>'$.event_type' END AS event_type,
         CASE WHEN json_type(obj, '$.student_id') = 'VARCHAR' THEN obj->>'$.student_id' END AS student_id,
         CASE WHEN json_type(obj, '$.room_id') = 'VARCHAR' THEN obj->>'$.room_id' END AS room_id
  FROM decoded
),
classified AS (
  SELECT *, CAST(broker_ts AS DATE) AS day,
         event_id IS NOT NULL AND event_ts IS NOT NULL AND student_id IS NOT NULL AND room_id IS NOT NULL AS complete,
         coalesce(event_id IS NOT NULL AND event_ts IS NOT NULL AND student_id IS NOT NULL AND room_id IS NOT NULL
                  AND event_type IN ('entered_classroom', 'left_classroom', 'submitted_assignment'), false) AS valid
  FROM fields
),
ranked AS (
  SELECT day, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, topic_partition, msg_offset) AS arrival
  FROM classified WHERE valid
)
SELECT c.day, count(*)::BIGINT AS messages, count(*) FILTER (WHERE valid)::BIGINT AS valid,
       coalesce((SELECT count(*) FROM ranked r WHERE r.day = c.day AND r.arrival > 1), 0)::BIGINT AS retries,
       count(*) FILTER (WHERE payload IS NULL)::BIGINT AS null_payload,
       count(*) FILTER (WHERE payload IS NOT NULL AND obj IS NULL)::BIGINT AS corrupt,
       count(*) FILTER (WHERE obj IS NOT NULL AND NOT complete)::BIGINT AS incomplete,
       count(*) FILTER (WHERE NOT valid AND complete)::BIGINT AS unknown_type
FROM classified c
GROUP BY c.day
