-- Volumes with more than two consecutive incrementals in id order.
WITH s AS (
  SELECT volume_id, coalesce(incremental, false) AS inc,
    sum(CASE WHEN coalesce(incremental, false) THEN 0 ELSE 1 END)
      OVER (PARTITION BY volume_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM backups WHERE volume_id IS NOT NULL
),
r AS (SELECT volume_id, seg, count(*) FILTER (WHERE inc) AS run FROM s GROUP BY volume_id, seg)
SELECT volume_id, CAST(max(run) AS INTEGER) AS longest_run FROM r GROUP BY volume_id HAVING max(run) > 2
