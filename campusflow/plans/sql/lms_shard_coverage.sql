-- Outcome of every LMS endpoint and day.
WITH resp AS (
  SELECT * FROM lms_responses WHERE endpoint LIKE '%/api/v1/grades' OR endpoint LIKE '%/api/v1/attendance'
),
pairs AS (SELECT * FROM (SELECT DISTINCT endpoint FROM resp), (SELECT DISTINCT dt FROM resp)),
tries AS (
  SELECT endpoint, dt, count(*) AS attempts, arg_max(http_status, (fetched_at, response_id)) AS last_status
  FROM resp GROUP BY ALL
),
counted AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array
  FROM resp WHERE http_status BETWEEN 200 AND 299
  QUALIFY row_number() OVER (PARTITION BY endpoint, dt ORDER BY fetched_at DESC, response_id DESC) = 1
),
items AS (SELECT endpoint, dt, unnest(CASE WHEN is_array THEN json_extract(body, '$[*]') END) AS item FROM counted),
objects AS (SELECT endpoint, dt, count(*) AS n FROM items WHERE json_type(item) = 'OBJECT' GROUP BY ALL)
SELECT p.endpoint, p.dt, coalesce(t.attempts, 0)::BIGINT AS attempts, t.last_status, coalesce(o.n, 0)::BIGINT AS objects,
       CASE WHEN t.attempts IS NULL THEN 'not_asked' WHEN c.endpoint IS NULL THEN 'failed'
            WHEN NOT c.is_array THEN 'quarantined' WHEN o.n IS NULL THEN 'empty' ELSE 'landed' END AS outcome
FROM pairs p
LEFT JOIN tries t ON t.endpoint = p.endpoint AND t.dt = p.dt
LEFT JOIN counted c ON c.endpoint = p.endpoint AND c.dt = p.dt
LEFT JOIN objects o ON o.endpoint = p.endpoint AND o.dt = p.dt
