-- One typed row per session mark of successful attendance responses.
WITH items AS (
  SELECT response_id, dt, unnest(CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END) END) AS item
  FROM (SELECT * FROM lms_responses WHERE http_status BETWEEN 200 AND 299 AND endpoint LIKE '%/api/v1/attendance')
)
SELECT response_id, CASE WHEN json_type(item, '$.student_id') = 'VARCHAR' THEN item->>'$.student_id' END AS student_id, CASE WHEN json_type(item, '$.course_id') = 'VARCHAR' THEN item->>'$.course_id' END AS course_id, CASE WHEN json_type(item, '$.session_dt') = 'VARCHAR' THEN item->>'$.session_dt' END AS session_dt,
       CASE WHEN json_type(item, '$.attended') = 'BOOLEAN' THEN CAST(item->>'$.attended' AS BOOLEAN) END AS attended, dt
FROM items WHERE json_type(item) = 'OBJECT'
