-- Feed cards as of 2025-07-01: preview, label and long-form age.
WITH r AS (SELECT DISTINCT * FROM incidents),
f AS (
  SELECT r.*, z.area_name,
         CASE WHEN r.is_anon = 1 THEN 'Anonymous User' ELSE coalesce(u.full_name, 'Unknown') END AS reporter_name,
         date_diff('microsecond', r.created_at, TIMESTAMP '2025-07-01 00:00:00') / 1e6 AS s
  FROM r JOIN zones z ON z.zone_id = r.zone_id LEFT JOIN users u ON u.user_id = r.user_id)
SELECT report_id, area_name, category, regexp_replace(category, '_', ' ') AS label,
       CASE WHEN length(description) > 100 THEN substr(description, 1, 100) || '...' ELSE description END AS preview,
       reporter_name, upvotes, status,
       CASE WHEN created_at IS NULL THEN NULL
            WHEN s / 31536000 > 1 THEN CAST(floor(s / 31536000)::BIGINT AS VARCHAR) || ' years ago'
            WHEN s / 2592000 > 1 THEN CAST(floor(s / 2592000)::BIGINT AS VARCHAR) || ' months ago'
            WHEN s / 86400 > 1 THEN CAST(floor(s / 86400)::BIGINT AS VARCHAR) || ' days ago'
            WHEN s / 3600 > 1 THEN CAST(floor(s / 3600)::BIGINT AS VARCHAR) || ' hours ago'
            WHEN s / 60 > 1 THEN CAST(floor(s / 60)::BIGINT AS VARCHAR) || ' minutes ago'
            ELSE CAST(floor(s)::BIGINT AS VARCHAR) || ' seconds ago' END AS age
FROM f
