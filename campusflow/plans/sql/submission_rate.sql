-- Per student share of work due by 2024-01-31 that was first submitted by then.
WITH items AS (
  SELECT student_id, work_id, min(due_at) AS due_at, min(submitted_at) AS first_submitted_at
  FROM assignment_work GROUP BY student_id, work_id
)
SELECT student_id, count(*)::BIGINT AS due_items,
       count(*) FILTER (WHERE first_submitted_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00')::BIGINT AS submitted_items,
       (count(*) FILTER (WHERE first_submitted_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00'))::DOUBLE / count(*) AS assignments_submitted_rate
FROM items WHERE due_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY student_id
