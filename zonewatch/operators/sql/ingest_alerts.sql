-- Logged alert submissions decided in request_id order; accepted ones numbered after the largest alert_id.
WITH sub AS (
  SELECT DISTINCT request_id, received_at, user_id, body,
         CASE WHEN strlen(body) > 10240 THEN 'too_large'
              WHEN lower(coalesce(content_type, '')) LIKE 'application/json%'
                   AND body IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN 'malformed'
              ELSE 'ok' END AS status,
         lower(coalesce(content_type, '')) LIKE 'application/json%' AS is_json,
         lower(coalesce(content_type, '')) LIKE 'application/x-www-form-urlencoded%' AS is_form
  FROM api_requests
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/alerts'),
f AS (
  SELECT *,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."zone_id"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)zone_id=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)zone_id=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_zone_id,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."message"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)message=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)message=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_message,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."severity"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)severity=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)severity=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_severity,
         CASE WHEN status <> 'ok' OR body IS NULL THEN NULL WHEN is_json THEN json_extract(body, '$."report_id"')::VARCHAR WHEN is_form AND regexp_matches(body, '(^|&)report_id=') THEN to_json(url_decode(replace(list_last(regexp_extract_all(body, '(?:^|&)report_id=([^&]*)', 1)), '+', ' ')))::VARCHAR END AS raw_report_id
  FROM sub),
v AS (
  SELECT request_id, received_at, status,
         (raw_zone_id IS NULL OR raw_zone_id IN ('null', 'false', '""') OR (raw_zone_id NOT LIKE '"%' AND TRY_CAST(raw_zone_id AS DOUBLE) = 0)) OR (raw_message IS NULL OR raw_message IN ('null', 'false', '""') OR (raw_message NOT LIKE '"%' AND TRY_CAST(raw_message AS DOUBLE) = 0)) OR (raw_severity IS NULL OR raw_severity IN ('null', 'false', '""') OR (raw_severity NOT LIKE '"%' AND TRY_CAST(raw_severity AS DOUBLE) = 0)) AS missing,
         TRY_CAST(nullif(regexp_extract(CASE WHEN raw_zone_id LIKE '"%' THEN json_extract_string(raw_zone_id, '$') ELSE raw_zone_id END, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS zone_id,
         NOT (raw_report_id IS NULL OR raw_report_id IN ('null', 'false', '""') OR (raw_report_id NOT LIKE '"%' AND TRY_CAST(raw_report_id AS DOUBLE) = 0)) AS report_given,
         CASE WHEN NOT (raw_report_id IS NULL OR raw_report_id IN ('null', 'false', '""') OR (raw_report_id NOT LIKE '"%' AND TRY_CAST(raw_report_id AS DOUBLE) = 0)) THEN TRY_CAST(nullif(regexp_extract(CASE WHEN raw_report_id LIKE '"%' THEN json_extract_string(raw_report_id, '$') ELSE raw_report_id END, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) END AS report_id,
         CASE WHEN raw_message LIKE '"%' THEN json_extract_string(raw_message, '$') ELSE raw_message END AS message,
         CASE WHEN raw_severity LIKE '"%' THEN json_extract_string(raw_severity, '$') ELSE raw_severity END AS severity
  FROM f),
d AS (
  SELECT v.*,
         CASE WHEN status <> 'ok' THEN 'malformed'
              WHEN missing THEN 'missing_field'
              WHEN NOT coalesce(severity IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'), false) THEN 'invalid_value'
              WHEN zone_id IS NULL THEN 'invalid_value'
              WHEN report_given AND report_id IS NULL THEN 'invalid_value'
              WHEN strlen(message) > 500 THEN 'too_long'
              WHEN zone_id NOT IN (SELECT zone_id FROM zones) THEN 'not_found'
              WHEN report_given AND report_id NOT IN (SELECT report_id FROM incidents) THEN 'not_found' END AS reason
  FROM v),
base AS (SELECT coalesce(max(alert_id), 0) AS b FROM alerts)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN (SELECT b FROM base) + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END::BIGINT AS alert_id,
       CASE WHEN reason IS NULL THEN zone_id END::BIGINT AS zone_id,
       CASE WHEN reason IS NULL THEN report_id END::BIGINT AS report_id,
       CASE WHEN reason IS NULL THEN message END AS message,
       CASE WHEN reason IS NULL THEN severity END AS severity,
       CASE WHEN reason IS NULL THEN received_at END AS broadcast
FROM d
