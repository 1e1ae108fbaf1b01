-- Valid sign-ups become accounts unless the normalised e-mail is stored or taken earlier in the batch.
WITH sub AS (
  SELECT DISTINCT request_id, received_at, user_id, body,
         CASE WHEN strlen(body) > 10240 THEN 'too_large'
              WHEN lower(coalesce(content_type, '')) LIKE 'application/json%'
                   AND body IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN 'malformed'
              ELSE 'ok' END AS status,
         lower(coalesce(content_type, '')) LIKE 'application/json%' AS is_json,
         lower(coalesce(content_type, '')) LIKE 'application/x-www-form-urlencoded%' AS is_form
  FROM api_requests
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/auth/register'),
f AS (
  SELECT *,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."full_name"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)full_name=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)full_name=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_full_name,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."email"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)email=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)email=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_email,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."phone"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)phone=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)phone=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_phone,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."role"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)role=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)role=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_role
  FROM sub),
v AS (
  SELECT request_id, received_at,
         regexp_replace(coalesce(CASE WHEN raw_full_name LIKE '"%' THEN json_extract_string(raw_full_name, '$') ELSE raw_full_name END, ''), '^\s+|\s+$', '', 'g') AS full_name,
         regexp_replace(coalesce(CASE WHEN raw_email LIKE '"%' THEN json_extract_string(raw_email, '$') ELSE raw_email END, ''), '^\s+|\s+$', '', 'g') AS email_t,
         regexp_replace(coalesce(CASE WHEN raw_phone LIKE '"%' THEN json_extract_string(raw_phone, '$') ELSE raw_phone END, ''), '^\s+|\s+$', '', 'g') AS phone,
         coalesce(CASE WHEN raw_role LIKE '"%' THEN json_extract_string(raw_role, '$') ELSE raw_role END, '') AS role
  FROM f WHERE status = 'ok'),
c AS (
  SELECT *, lower(email_t) AS email,
         full_name <> '' AND length(full_name) <= 100
         AND email_t <> '' AND regexp_full_match(email_t, '[^\s@]+@[^\s@]+\.[^\s@]+')
         AND phone <> '' AND regexp_full_match(phone, '[0-9 +\-()]{7,20}')
         AND role IN ('PUBLIC_USER', 'ADMIN') AS valid
  FROM v),
firsts AS (SELECT email, min(request_id) AS first_id FROM c WHERE valid GROUP BY email),
d AS (
  SELECT c.*,
         CASE WHEN NOT valid THEN 'invalid'
              WHEN c.email IN (SELECT email FROM users WHERE email IS NOT NULL) THEN 'duplicate'
              WHEN c.request_id <> (SELECT first_id FROM firsts WHERE firsts.email = c.email) THEN 'duplicate' END AS reason
  FROM c),
base AS (SELECT coalesce(max(user_id), 0) AS b FROM users)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN (SELECT b FROM base) + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END::BIGINT AS user_id,
       CASE WHEN reason IS NULL THEN full_name END AS full_name,
       CASE WHEN reason IS NULL THEN email END AS email,
       CASE WHEN reason IS NULL THEN phone END AS phone,
       CASE WHEN reason IS NULL THEN role END AS role,
       CASE WHEN reason IS NULL THEN received_at END AS created_at
FROM d
