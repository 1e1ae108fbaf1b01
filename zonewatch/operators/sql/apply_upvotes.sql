-- Counters after logged votes, with no per-user deduplication; unknown reports are rejected.
WITH r AS (SELECT DISTINCT report_id, upvotes FROM incidents),
v AS (
  SELECT DISTINCT request_id, TRY_CAST(regexp_extract(split_part(path, '?', 1), '^/api/incidents/([0-9]+)/upvote$', 1) AS BIGINT) AS report_id
  FROM api_requests
  WHERE method = 'POST' AND user_id IS NOT NULL AND regexp_matches(split_part(path, '?', 1), '^/api/incidents/[0-9]+/upvote$')),
c AS (SELECT report_id, count(*) AS n FROM v GROUP BY report_id)
SELECT r.report_id, (r.upvotes + coalesce(c.n, 0))::BIGINT AS upvotes, coalesce(c.n, 0)::BIGINT AS votes_applied
FROM r LEFT JOIN c ON c.report_id = r.report_id
