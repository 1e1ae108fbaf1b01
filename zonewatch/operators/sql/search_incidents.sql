-- Category 'theft' applies as THEFT, status 'bogus' is ignored, keyword ' road_closed ' is trimmed.
SELECT DISTINCT report_id, user_id, zone_id, category, description, is_anon, upvotes, status, created_at
FROM incidents
WHERE category = 'THEFT' AND upper(description) LIKE '%ROAD_CLOSED%'
