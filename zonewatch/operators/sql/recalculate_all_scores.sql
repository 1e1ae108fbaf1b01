-- Every zone rescored: max(0, 100 - 10n), high risk below 40.
WITH r AS (SELECT DISTINCT * FROM incidents),
c AS (SELECT zone_id, count(*) AS n FROM r WHERE zone_id IS NOT NULL GROUP BY zone_id),
s AS (SELECT z.zone_id, z.area_name, z.latitude, z.longitude,
             greatest(0.0, 100.0 - 10.0 * coalesce(c.n, 0))::DOUBLE AS score
      FROM zones z LEFT JOIN c ON c.zone_id = z.zone_id)
SELECT zone_id, area_name, latitude, longitude, score AS safety_score,
       CASE WHEN score < 40 THEN 1 ELSE 0 END::INTEGER AS is_high_risk
FROM s
