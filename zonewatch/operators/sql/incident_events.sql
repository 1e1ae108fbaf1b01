-- Reports of one kind in one zone that follow each other within an hour.
WITH r AS (
  SELECT DISTINCT report_id, zone_id, category, created_at, status, coalesce(upvotes, 0) AS upvotes
  FROM incidents WHERE zone_id IS NOT NULL AND created_at IS NOT NULL),
s AS (SELECT *, lag(created_at) OVER (PARTITION BY zone_id, category ORDER BY created_at, report_id) AS before FROM r),
e AS (
  SELECT *, sum(CASE WHEN before IS NULL OR created_at - before > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY zone_id, category ORDER BY created_at, report_id ROWS UNBOUNDED PRECEDING) AS event FROM s)
SELECT zone_id, category, min(created_at) AS started_at, max(created_at) AS ended_at, count(*)::BIGINT AS report_count,
  count(*) FILTER (status IS DISTINCT FROM 'RESOLVED')::BIGINT AS unresolved, sum(upvotes)::BIGINT AS upvotes
FROM e GROUP BY zone_id, category, event
