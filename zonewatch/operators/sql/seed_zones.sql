-- Zones plus the starter list when at most five zones exist.
WITH st AS (SELECT count(*) AS n, coalesce(max(zone_id), 0) AS mx FROM zones)
SELECT zone_id, area_name, latitude, longitude, safety_score, is_high_risk FROM zones
UNION ALL
SELECT (st.mx + s.seed_order)::BIGINT, s.area_name, s.latitude, s.longitude, s.safety_score, s.is_high_risk
FROM zone_seed s, st WHERE st.n <= 5
