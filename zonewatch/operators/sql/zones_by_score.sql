-- All zones with their place when ordered by score, most dangerous first, NULL last.
SELECT zone_id, area_name, latitude, longitude, safety_score, is_high_risk,
       row_number() OVER (ORDER BY safety_score ASC NULLS LAST, zone_id ASC)::BIGINT AS position
FROM zones
