-- Search cards as of 2025-07-01 for every report in a known zone.
WITH r AS (SELECT DISTINCT * FROM incidents),
f AS (
  SELECT r.*, z.area_name,
         CASE WHEN r.is_anon = 1 THEN 'Anonymous User' ELSE coalesce(u.full_name, 'Unknown') END AS reporter,
         floor(date_diff('microsecond', r.created_at, TIMESTAMP '2025-07-01 00:00:00') / 1e6) AS s,
         CASE WHEN length(r.description) > 150 THEN substr(r.description, 1, 150) || '…' ELSE r.description END AS cut
  FROM r JOIN zones z ON z.zone_id = r.zone_id LEFT JOIN users u ON u.user_id = r.user_id)
SELECT report_id, area_name, regexp_replace(category, '_', ' ') AS label,
       replace(replace(replace(cut, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS preview,
       reporter, status, coalesce(upvotes, 0)::BIGINT AS upvotes,
       CASE WHEN created_at IS NULL THEN NULL
            WHEN s < 60 THEN 'just now'
            WHEN s < 3600 THEN CAST(floor(s / 60)::BIGINT AS VARCHAR) || 'm ago'
            WHEN s < 86400 THEN CAST(floor(s / 3600)::BIGINT AS VARCHAR) || 'h ago'
            ELSE CAST(floor(s / 86400)::BIGINT AS VARCHAR) || 'd ago' END AS age
FROM f
