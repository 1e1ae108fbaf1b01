-- Roles after logged changes: per user the accepted change with the largest request_id wins.
WITH sub AS (
  SELECT DISTINCT request_id, received_at, TRY_CAST(regexp_extract(split_part(path, '?', 1), '^/api/admin/users/([0-9]+)/role$', 1) AS BIGINT) AS target, body,
         CASE WHEN strlen(body) > 10240 THEN 'too_large'
              WHEN lower(coalesce(content_type, '')) LIKE 'application/json%'
                   AND body IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN 'malformed'
              ELSE 'ok' END AS status,
         lower(coalesce(content_type, '')) LIKE 'application/json%' AS is_json,
         lower(coalesce(content_type, '')) LIKE 'application/x-www-form-urlencoded%' AS is_form
  FROM api_requests
  WHERE method = 'PUT' AND regexp_matches(split_part(path, '?', 1), '^/api/admin/users/[0-9]+/role$')),
f AS (
  SELECT *,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."role"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)role=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)role=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_role
  FROM sub),
v AS (SELECT request_id, target, CASE WHEN raw_role LIKE '"%' THEN json_extract_string(raw_role, '$') ELSE raw_role END AS role FROM f WHERE status = 'ok'),
ok AS (
  SELECT target, arg_max(role, request_id) AS role FROM v
  WHERE role IN ('PUBLIC_USER', 'ADMIN') AND target IN (SELECT user_id FROM users)
  GROUP BY target)
SELECT u.user_id, coalesce(ok.role, u.role) AS role, ok.target IS NOT NULL AS changed
FROM users u LEFT JOIN ok ON ok.target = u.user_id
