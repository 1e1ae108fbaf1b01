-- Rescore each distinct existing zone named by a logged recalculation request.
WITH r AS (SELECT DISTINCT * FROM incidents),
req AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(substr(split_part(path, '?', 1), 23), '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS zone_id
  FROM api_requests
  WHERE method = 'POST' AND starts_with(split_part(path, '?', 1), '/api/safety/calculate/')),
c AS (SELECT z.zone_id, z.area_name, (SELECT count(*) FROM r WHERE r.zone_id = z.zone_id) AS n
      FROM zones z WHERE z.zone_id IN (SELECT zone_id FROM req WHERE zone_id IS NOT NULL)),
s AS (SELECT *, greatest(0.0, 100.0 - 10.0 * n)::DOUBLE AS score FROM c)
SELECT zone_id, area_name, n::BIGINT AS incident_count, score AS new_score,
       CASE WHEN score < 40 THEN 1 ELSE 0 END::INTEGER AS is_high_risk,
       'Safety score recalculated: ' || CAST(CAST(score AS BIGINT) AS VARCHAR) || ' ('
         || CASE WHEN score < 40 THEN 'HIGH RISK' ELSE 'Normal' END || ')' AS message
FROM s
