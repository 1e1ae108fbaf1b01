-- Distinct reports per known zone, with stored score and flag; empty zones absent.
WITH r AS (SELECT DISTINCT * FROM incidents),
c AS (SELECT zone_id, count(*) AS n FROM r WHERE zone_id IS NOT NULL GROUP BY zone_id)
SELECT z.zone_id, z.area_name, c.n::BIGINT AS incident_count, z.safety_score, z.is_high_risk
FROM c JOIN zones z ON z.zone_id = c.zone_id
