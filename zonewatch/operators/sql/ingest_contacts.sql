-- Logged emergency-contact submissions decided in request_id order.
WITH sub AS (
  SELECT DISTINCT request_id, received_at, user_id, body,
         CASE WHEN strlen(body) > 10240 THEN 'too_large'
              WHEN lower(coalesce(content_type, '')) LIKE 'application/json%'
                   AND body IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN 'malformed'
              ELSE 'ok' END AS status,
         lower(coalesce(content_type, '')) LIKE 'application/json%' AS is_json,
         lower(coalesce(content_type, '')) LIKE 'application/x-www-form-urlencoded%' AS is_form
  FROM api_requests
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/emergency/contacts'),
f AS (
  SELECT *,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."name"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)name=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)name=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_name,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."phone"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)phone=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)phone=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_phone,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."relation"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)relation=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)relation=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_relation
  FROM sub),
v AS (
  SELECT request_id, user_id, status,
         (raw_name IS NULL OR raw_name IN ('null', 'false', '""') OR (raw_name NOT LIKE '"%' AND TRY_CAST(raw_name AS DOUBLE) = 0)) OR (raw_phone IS NULL OR raw_phone IN ('null', 'false', '""') OR (raw_phone NOT LIKE '"%' AND TRY_CAST(raw_phone AS DOUBLE) = 0)) OR (raw_relation IS NULL OR raw_relation IN ('null', 'false', '""') OR (raw_relation NOT LIKE '"%' AND TRY_CAST(raw_relation AS DOUBLE) = 0)) AS missing,
         CASE WHEN raw_name LIKE '"%' THEN json_extract_string(raw_name, '$') ELSE raw_name END AS name, CASE WHEN raw_phone LIKE '"%' THEN json_extract_string(raw_phone, '$') ELSE raw_phone END AS phone, CASE WHEN raw_relation LIKE '"%' THEN json_extract_string(raw_relation, '$') ELSE raw_relation END AS relation
  FROM f),
d AS (
  SELECT v.*,
         CASE WHEN user_id IS NULL THEN 'unauthenticated'
              WHEN status <> 'ok' THEN 'malformed'
              WHEN missing THEN 'missing_field'
              WHEN NOT coalesce(relation IN ('Family', 'Friend', 'Colleague', 'Doctor', 'Police'), false) THEN 'invalid_value'
              WHEN coalesce(strlen(name) > 100 OR strlen(phone) > 20 OR strlen(relation) > 50, false) THEN 'too_long'
              WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'not_found' END AS reason
  FROM v),
base AS (SELECT coalesce(max(contact_id), 0) AS b FROM contacts)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN (SELECT b FROM base) + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END::BIGINT AS contact_id,
       CASE WHEN reason IS NULL THEN user_id END::BIGINT AS user_id,
       CASE WHEN reason IS NULL THEN name END AS name,
       CASE WHEN reason IS NULL THEN phone END AS phone,
       CASE WHEN reason IS NULL THEN relation END AS relation
FROM d
