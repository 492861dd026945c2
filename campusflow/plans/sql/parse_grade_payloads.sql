-- One typed row per grade object of successful grade responses.
WITH items AS (
  SELECT response_id, dt, unnest(CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END) END) AS item
  FROM (SELECT * FROM lms_responses WHERE http_status BETWEEN 200 AND 299 AND endpoint LIKE '%/api/v1/grades')
)
SELECT response_id, CASE WHEN json_type(item, '$.grade_id') = 'VARCHAR' THEN item->>'$.grade_id' END AS grade_id, CASE WHEN json_type(item, '$.student_id') = 'VARCHAR' THEN item->>'$.student_id' END AS student_id, CASE WHEN json_type(item, '$.course_id') = 'VARCHAR' THEN item->>'$.course_id' END AS course_id,
       CASE WHEN json_type(item, '$.grade') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(item->>'$.grade' AS BIGINT)
              WHEN json_type(item, '$.grade') = 'DOUBLE' AND TRY_CAST(item->>'$.grade' AS DOUBLE) = floor(TRY_CAST(item->>'$.grade' AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(item->>'$.grade' AS DOUBLE) AS BIGINT) END AS grade,
       CASE WHEN json_type(item, '$.graded_at') = 'VARCHAR' THEN item->>'$.graded_at' END AS graded_at, dt
FROM items WHERE json_type(item) = 'OBJECT'
