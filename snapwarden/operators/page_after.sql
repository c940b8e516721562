-- The 100 tasks after the first page.
SELECT CAST(rn AS INTEGER) AS row_no, id, created_at FROM (
  SELECT id, created_at, row_number() OVER (ORDER BY created_at, id) AS rn FROM tasks) WHERE rn BETWEEN 101 AND 200
