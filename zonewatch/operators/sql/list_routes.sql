-- Stored routes whose two zones exist, with both ends.
SELECT r.route_id, r.safety_rate, r.last_calc, r.start_zone, s.area_name AS start_name, s.is_high_risk AS start_high_risk,
       r.end_zone, e.area_name AS end_name, e.is_high_risk AS end_high_risk
FROM routes r JOIN zones s ON s.zone_id = r.start_zone JOIN zones e ON e.zone_id = r.end_zone
