-- Requests without the sign-in or role that their path needs.
WITH q AS (
  SELECT DISTINCT request_id, user_id, method, regexp_replace(lower(split_part(path, '?', 1)), '/$', '') AS p FROM api_requests),
c AS (
  SELECT request_id, user_id,
    p = '/api/admin' OR p LIKE '/api/admin/%'
      OR method = 'GET' AND p IN ('/api/analytics/summary', '/api/analytics/by-category', '/api/analytics/by-zone', '/api/analytics/trend', '/api/dashboard/admin')
      OR method = 'POST' AND (p IN ('/api/alerts', '/api/routes/calculate') OR regexp_full_match(p, '/api/safety/calculate/[^/]+')) AS for_admins,
    method = 'GET' AND p IN ('/api/dashboard/user', '/api/incidents/my', '/api/emergency/contacts')
      OR method = 'POST' AND (p IN ('/api/incidents', '/api/emergency/contacts') OR regexp_full_match(p, '/api/incidents/[^/]+/upvote'))
      OR method = 'DELETE' AND regexp_full_match(p, '/api/emergency/contacts/[^/]+') AS for_users
  FROM q)
SELECT c.request_id, c.user_id, u.role, CASE WHEN c.user_id IS NULL THEN 'unauthenticated' ELSE 'forbidden' END AS reason
FROM c LEFT JOIN users u ON u.user_id = c.user_id
WHERE (for_admins OR for_users) AND c.user_id IS NULL OR for_admins AND u.role IS DISTINCT FROM 'ADMIN'
