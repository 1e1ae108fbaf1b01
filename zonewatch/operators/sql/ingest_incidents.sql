-- Logged incident submissions decided in request_id order; accepted ones numbered after the largest report_id.
WITH sub AS (
  SELECT DISTINCT request_id, received_at, user_id, body,
         CASE WHEN strlen(body) > 10240 THEN 'too_large'
              WHEN lower(coalesce(content_type, '')) LIKE 'application/json%'
                   AND body IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN 'malformed'
              ELSE 'ok' END AS status,
         lower(coalesce(content_type, '')) LIKE 'application/json%' AS is_json,
         lower(coalesce(content_type, '')) LIKE 'application/x-www-form-urlencoded%' AS is_form
  FROM api_requests
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/incidents'),
f AS (
  SELECT *,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."zone_id"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)zone_id=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)zone_id=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_zone_id,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."category"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)category=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)category=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_category,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."description"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)description=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)description=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_description,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."is_anon"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)is_anon=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)is_anon=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_is_anon
  FROM sub),
v AS (
  SELECT request_id, received_at, user_id AS caller, status,
         (raw_zone_id IS NULL OR raw_zone_id IN ('null', 'false', '""') OR (raw_zone_id NOT LIKE '"%' AND TRY_CAST(raw_zone_id AS DOUBLE) = 0)) OR (raw_category IS NULL OR raw_category IN ('null', 'false', '""') OR (raw_category NOT LIKE '"%' AND TRY_CAST(raw_category AS DOUBLE) = 0)) OR (raw_description IS NULL OR raw_description IN ('null', 'false', '""') OR (raw_description NOT LIKE '"%' AND TRY_CAST(raw_description AS DOUBLE) = 0)) AS missing,
         TRY_CAST(nullif(regexp_extract(CASE WHEN raw_zone_id LIKE '"%' THEN json_extract_string(raw_zone_id, '$') ELSE raw_zone_id END, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS zone_id,
         CASE WHEN raw_category LIKE '"%' THEN json_extract_string(raw_category, '$') ELSE raw_category END AS category,
         CASE WHEN raw_description LIKE '"%' THEN json_extract_string(raw_description, '$') ELSE raw_description END AS description,
         coalesce((raw_is_anon NOT LIKE '"%' AND TRY_CAST(raw_is_anon AS DOUBLE) = 1) OR raw_is_anon IN ('true', '"1"'), false) AS anon
  FROM f),
d AS (
  SELECT v.*,
         CASE WHEN status <> 'ok' THEN 'malformed'
              WHEN caller IS NULL THEN 'unauthenticated'
              WHEN missing THEN 'missing_field'
              WHEN NOT coalesce(category IN ('THEFT', 'HARASSMENT', 'ACCIDENT', 'ROAD_HAZARD', 'SUSPICIOUS', 'WATERLOGGING', 'OTHER'), false) THEN 'invalid_value'
              WHEN zone_id IS NULL THEN 'invalid_value'
              WHEN strlen(description) > 1000 THEN 'too_long'
              WHEN zone_id NOT IN (SELECT zone_id FROM zones) THEN 'not_found' END AS reason
  FROM v),
base AS (SELECT coalesce(max(report_id), 0) AS b FROM incidents)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN (SELECT b FROM base) + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END::BIGINT AS report_id,
       CASE WHEN reason IS NULL THEN CASE WHEN anon THEN NULL ELSE caller END END::BIGINT AS user_id,
       CASE WHEN reason IS NULL THEN zone_id END::BIGINT AS zone_id,
       CASE WHEN reason IS NULL THEN category END AS category,
       CASE WHEN reason IS NULL THEN description END AS description,
       CASE WHEN reason IS NULL THEN CASE WHEN anon THEN 1 ELSE 0 END END::INTEGER AS is_anon,
       CASE WHEN reason IS NULL THEN 0 END::BIGINT AS upvotes,
       CASE WHEN reason IS NULL THEN 'PENDING' END AS status,
       CASE WHEN reason IS NULL THEN received_at END AS created_at
FROM d
