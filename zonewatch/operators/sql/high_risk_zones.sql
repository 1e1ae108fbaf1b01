-- Zones whose stored flag is set.
SELECT zone_id, area_name, latitude, longitude, safety_score, is_high_risk FROM zones WHERE is_high_risk = 1
