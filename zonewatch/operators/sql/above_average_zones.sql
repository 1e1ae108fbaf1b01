-- Zones with more reports than all reports divided by distinct reported zones (exact).
WITH r AS (SELECT DISTINCT * FROM incidents),
c AS (SELECT zone_id, count(*) AS n FROM r WHERE zone_id IS NOT NULL GROUP BY zone_id),
t AS (SELECT (SELECT count(*) FROM r) AS total, (SELECT count(DISTINCT zone_id) FROM r) AS zc)
SELECT z.zone_id, z.area_name
FROM zones z JOIN c ON c.zone_id = z.zone_id, t
WHERE t.zc > 0 AND c.n * t.zc > t.total
