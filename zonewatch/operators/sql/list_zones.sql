-- All zones.
SELECT zone_id, area_name, latitude, longitude, safety_score, is_high_risk FROM zones
