-- Stored routes whose rate differs from the mean of the two current scores (NULL as 0).
WITH j AS (
  SELECT r.*, (coalesce(s.safety_score, 0) + coalesce(e.safety_score, 0)) / 2.0 AS cur
  FROM routes r JOIN zones s ON s.zone_id = r.start_zone JOIN zones e ON e.zone_id = r.end_zone)
SELECT route_id, start_zone, end_zone, safety_rate AS stored_rate, cur::DOUBLE AS current_rate, last_calc
FROM j WHERE safety_rate <> cur
