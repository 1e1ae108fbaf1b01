-- Seven calendar days ending on 2025-06-30 (as of 18:00), zero-filled.
WITH r AS (SELECT DISTINCT * FROM incidents),
days AS (SELECT unnest(generate_series(DATE '2025-06-24', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS d),
c AS (
  SELECT created_at::DATE AS d, count(*) AS n FROM r
  WHERE created_at >= TIMESTAMP '2025-06-24 00:00:00' AND created_at <= TIMESTAMP '2025-06-30 18:00:00'
  GROUP BY 1)
SELECT strftime(days.d, '%Y-%m-%d') AS day, coalesce(c.n, 0)::BIGINT AS incident_count
FROM days LEFT JOIN c ON c.d = days.d
