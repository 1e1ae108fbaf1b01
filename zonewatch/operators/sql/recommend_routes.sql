-- Every trip request rated from the stored directed pair or the mean of current scores.
WITH best AS (
  SELECT start_zone, end_zone, arg_min(route_id, route_id) AS route_id, arg_min(safety_rate, route_id) AS rate
  FROM routes GROUP BY start_zone, end_zone),
j AS (
  SELECT t.request_id, t.start_zone AS sz, t.end_zone AS ez, b.route_id AS rid, b.rate AS stored_rate,
         s.zone_id IS NOT NULL AND e.zone_id IS NOT NULL AS both_known,
         s.area_name AS sn, s.safety_score AS ss, s.is_high_risk AS sh,
         e.area_name AS en, e.safety_score AS es, e.is_high_risk AS eh
  FROM trip_requests t
  LEFT JOIN best b ON b.start_zone = t.start_zone AND b.end_zone = t.end_zone
  LEFT JOIN zones s ON s.zone_id = t.start_zone
  LEFT JOIN zones e ON e.zone_id = t.end_zone),
o AS (
  SELECT *,
         CASE WHEN sz IS NULL OR ez IS NULL THEN 'rejected'
              WHEN rid IS NOT NULL AND both_known THEN 'stored'
              WHEN sz = ez OR NOT both_known THEN 'rejected'
              ELSE 'computed' END AS outcome,
         coalesce(sh = 1, false) OR coalesce(eh = 1, false) AS warn
  FROM j),
v AS (
  SELECT *, CASE WHEN outcome = 'stored' THEN stored_rate ELSE (coalesce(ss, 0) + coalesce(es, 0)) / 2.0 END AS rate
  FROM o)
SELECT request_id, outcome,
       CASE WHEN outcome = 'stored' THEN rid END AS route_id,
       CASE WHEN outcome <> 'rejected' THEN rate END::DOUBLE AS safety_rate,
       CASE WHEN outcome <> 'rejected' THEN warn END AS warning,
       CASE WHEN outcome <> 'rejected' THEN CASE WHEN warn THEN 'high' WHEN rate < 60 THEN 'medium' ELSE 'safe' END END AS tier,
       CASE WHEN outcome <> 'rejected' THEN sz END AS start_zone,
       CASE WHEN outcome <> 'rejected' THEN sn END AS start_name,
       CASE WHEN outcome <> 'rejected' THEN ss END AS start_score,
       CASE WHEN outcome <> 'rejected' THEN sh END AS start_high_risk,
       CASE WHEN outcome <> 'rejected' THEN ez END AS end_zone,
       CASE WHEN outcome <> 'rejected' THEN en END AS end_name,
       CASE WHEN outcome <> 'rejected' THEN es END AS end_score,
       CASE WHEN outcome <> 'rejected' THEN eh END AS end_high_risk
FROM v
