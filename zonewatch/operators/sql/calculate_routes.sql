-- Logged trip calculations rated as the mean of the two zone scores; accepted ones numbered after the largest route_id.
WITH sub AS (
  SELECT DISTINCT request_id, received_at, user_id, body,
         CASE WHEN strlen(body) > 10240 THEN 'too_large'
              WHEN lower(coalesce(content_type, '')) LIKE 'application/json%'
                   AND body IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN 'malformed'
              ELSE 'ok' END AS status,
         lower(coalesce(content_type, '')) LIKE 'application/json%' AS is_json,
         lower(coalesce(content_type, '')) LIKE 'application/x-www-form-urlencoded%' AS is_form
  FROM api_requests
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/routes/calculate'),
f AS (
  SELECT *,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."start_zone"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)start_zone=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)start_zone=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_start_zone,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."end_zone"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)end_zone=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)end_zone=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_end_zone
  FROM sub),
v AS (
  SELECT request_id, received_at, status,
         (raw_start_zone IS NULL OR raw_start_zone IN ('null', 'false', '""') OR (raw_start_zone NOT LIKE '"%' AND TRY_CAST(raw_start_zone AS DOUBLE) = 0)) OR (raw_end_zone IS NULL OR raw_end_zone IN ('null', 'false', '""') OR (raw_end_zone NOT LIKE '"%' AND TRY_CAST(raw_end_zone AS DOUBLE) = 0)) AS missing,
         TRY_CAST(nullif(regexp_extract(CASE WHEN raw_start_zone LIKE '"%' THEN json_extract_string(raw_start_zone, '$') ELSE raw_start_zone END, '\A([+-]?[0-9]+)\z', 1), '') AS BIGINT) AS sz, TRY_CAST(nullif(regexp_extract(CASE WHEN raw_end_zone LIKE '"%' THEN json_extract_string(raw_end_zone, '$') ELSE raw_end_zone END, '\A([+-]?[0-9]+)\z', 1), '') AS BIGINT) AS ez
  FROM f),
d AS (
  SELECT v.*, s.safety_score AS ss, e.safety_score AS es,
         CASE WHEN status <> 'ok' THEN 'malformed'
              WHEN missing THEN 'missing_field'
              WHEN sz IS NULL OR ez IS NULL THEN 'invalid_value'
              WHEN s.zone_id IS NULL OR e.zone_id IS NULL THEN 'not_found' END AS reason
  FROM v LEFT JOIN zones s ON s.zone_id = v.sz LEFT JOIN zones e ON e.zone_id = v.ez),
base AS (SELECT coalesce(max(route_id), 0) AS b FROM routes)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN (SELECT b FROM base) + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END::BIGINT AS route_id,
       CASE WHEN reason IS NULL THEN sz END::BIGINT AS start_zone,
       CASE WHEN reason IS NULL THEN ez END::BIGINT AS end_zone,
       CASE WHEN reason IS NULL THEN (coalesce(ss, 0) + coalesce(es, 0)) / 2.0 END::DOUBLE AS safety_rate,
       CASE WHEN reason IS NULL THEN received_at END AS last_calc
FROM d
