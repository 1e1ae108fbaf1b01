-- Matches of the standard search before the zone join, pages of 25, page 2.
WITH m AS (SELECT DISTINCT report_id FROM incidents WHERE category = 'THEFT' AND upper(description) LIKE '%ROAD_CLOSED%')
SELECT count(*)::BIGINT AS total_count, CAST(ceil(count(*) / 25.0) AS BIGINT) AS total_pages,
       2::INTEGER AS page, 25::INTEGER AS "limit"
FROM m
