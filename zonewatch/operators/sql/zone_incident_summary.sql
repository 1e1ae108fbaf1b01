-- Every zone with its total, resolved and pending distinct reports.
WITH r AS (SELECT DISTINCT * FROM incidents),
c AS (SELECT zone_id, count(*) AS n, count(*) FILTER (WHERE status = 'RESOLVED') AS res,
             count(*) FILTER (WHERE status = 'PENDING') AS pen
      FROM r WHERE zone_id IS NOT NULL GROUP BY zone_id)
SELECT z.zone_id, z.area_name, z.safety_score, z.is_high_risk,
       coalesce(c.n, 0)::BIGINT AS total_incidents, coalesce(c.res, 0)::BIGINT AS resolved,
       coalesce(c.pen, 0)::BIGINT AS pending
FROM zones z LEFT JOIN c ON c.zone_id = z.zone_id
