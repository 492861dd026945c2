-- Landing summary per dataset and day: counted responses, landed objects, quarantined bodies.
WITH resp AS (
  SELECT *, CASE WHEN endpoint LIKE '%/api/v1/grades' THEN 'grades'
                 WHEN endpoint LIKE '%/api/v1/attendance' THEN 'attendance' END AS dataset
  FROM lms_responses
),
days AS (SELECT DISTINCT dataset, dt FROM resp WHERE dataset IS NOT NULL),
counted AS (
  SELECT * FROM resp WHERE dataset IS NOT NULL AND http_status BETWEEN 200 AND 299
  QUALIFY row_number() OVER (PARTITION BY endpoint, dt ORDER BY fetched_at DESC, response_id DESC) = 1
),
flagged AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array FROM counted),
items AS (SELECT dataset, dt, unnest(CASE WHEN is_array THEN json_extract(body, '$[*]') END) AS item FROM flagged),
objects AS (SELECT dataset, dt, count(*) AS n FROM items WHERE json_type(item) = 'OBJECT' GROUP BY ALL),
responses AS (SELECT dataset, dt, count(*) AS n, count(*) FILTER (WHERE NOT is_array) AS q FROM flagged GROUP BY ALL)
SELECT d.dataset, d.dt, coalesce(r.n, 0)::BIGINT AS responses, coalesce(o.n, 0)::BIGINT AS objects,
       coalesce(r.q, 0)::BIGINT AS quarantined
FROM days d
LEFT JOIN responses r ON r.dataset = d.dataset AND r.dt = d.dt
LEFT JOIN objects o ON o.dataset = d.dataset AND o.dt = d.dt
