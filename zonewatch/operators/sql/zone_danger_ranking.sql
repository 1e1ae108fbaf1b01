-- Fresh score, flag, counts by status and grade for every zone.
WITH r AS (SELECT DISTINCT * FROM incidents),
c AS (SELECT zone_id, count(*) AS n, count(*) FILTER (WHERE status = 'RESOLVED') AS res,
             count(*) FILTER (WHERE status = 'PENDING') AS pen
      FROM r WHERE zone_id IS NOT NULL GROUP BY zone_id),
s AS (SELECT z.zone_id, z.area_name, coalesce(c.n, 0) AS n, coalesce(c.res, 0) AS res, coalesce(c.pen, 0) AS pen,
             greatest(0.0, 100.0 - 10.0 * coalesce(c.n, 0))::DOUBLE AS score
      FROM zones z LEFT JOIN c ON c.zone_id = z.zone_id)
SELECT zone_id, area_name, score AS safety_score, CASE WHEN score < 40 THEN 1 ELSE 0 END::INTEGER AS is_high_risk,
       n::BIGINT AS total_incidents, res::BIGINT AS resolved, pen::BIGINT AS pending,
       CASE WHEN score >= 80 THEN 'A' WHEN score >= 60 THEN 'B' WHEN score >= 40 THEN 'C' ELSE 'D' END AS grade
FROM s
