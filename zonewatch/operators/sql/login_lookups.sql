-- Each parseable sign-in attempt matched to the lowest user_id with that exact stored e-mail.
WITH sub AS (
  SELECT DISTINCT request_id, received_at, user_id, body,
         CASE WHEN strlen(body) > 10240 THEN 'too_large'
              WHEN lower(coalesce(content_type, '')) LIKE 'application/json%'
                   AND body IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN 'malformed'
              ELSE 'ok' END AS status,
         lower(coalesce(content_type, '')) LIKE 'application/json%' AS is_json,
         lower(coalesce(content_type, '')) LIKE 'application/x-www-form-urlencoded%' AS is_form
  FROM api_requests
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/auth/login'),
f AS (
  SELECT *,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."email"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)email=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)email=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_email
  FROM sub),
v AS (
  SELECT request_id,
         CASE WHEN raw_email LIKE '"%' THEN lower(regexp_replace(json_extract_string(raw_email, '$'), '^\s+|\s+$', '', 'g')) END AS email
  FROM f WHERE status = 'ok'),
a AS (SELECT email, min(user_id) AS user_id FROM users WHERE email IS NOT NULL GROUP BY email)
SELECT v.request_id, v.email, u.user_id, u.full_name, u.role
FROM v LEFT JOIN a ON a.email = v.email LEFT JOIN users u ON u.user_id = a.user_id
