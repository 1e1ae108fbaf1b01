-- Sign-in and sign-up requests placed in 15-minute windows per address; beyond 20 in a window is limited.
WITH RECURSIVE q AS (
  SELECT request_id, ip, received_at,
         row_number() OVER (PARTITION BY ip ORDER BY received_at, request_id) AS rn
  FROM (SELECT DISTINCT request_id, ip, received_at FROM api_requests WHERE starts_with(path, '/api/auth/'))),
w AS (
  SELECT request_id, ip, rn, received_at AS window_start, 1::BIGINT AS position FROM q WHERE rn = 1
  UNION ALL
  SELECT q.request_id, q.ip, q.rn,
         CASE WHEN q.received_at >= w.window_start + INTERVAL 15 MINUTE THEN q.received_at ELSE w.window_start END,
         CASE WHEN q.received_at >= w.window_start + INTERVAL 15 MINUTE THEN 1 ELSE w.position + 1 END
  FROM w JOIN q ON q.ip = w.ip AND q.rn = w.rn + 1)
SELECT request_id, ip, window_start, position, position > 20 AS limited FROM w
