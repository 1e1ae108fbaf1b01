-- Zones whose upper-cased name contains BAZAR, with the match total.
WITH m AS (SELECT * FROM zones WHERE upper(area_name) LIKE '%BAZAR%')
SELECT zone_id, area_name, latitude, longitude, safety_score, is_high_risk, (SELECT count(*) FROM m)::BIGINT AS total FROM m
