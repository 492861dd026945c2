-- Per student work items first submitted after the deadline since 2024-01-01.
WITH items AS (
  SELECT student_id, work_id, min(due_at) AS due_at, min(submitted_at) AS first_submitted_at
  FROM assignment_work GROUP BY student_id, work_id
)
SELECT student_id,
       (count(*) FILTER (WHERE first_submitted_at > due_at
                         AND first_submitted_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'))::INTEGER AS late_submissions_count_30d
FROM items GROUP BY student_id
