-- Zones touched by reports since 2025-06-01 get a fresh score; others keep stored values.
WITH r AS (SELECT DISTINCT * FROM incidents),
touched AS (SELECT DISTINCT zone_id FROM r WHERE created_at >= TIMESTAMP '2025-06-01 00:00:00' AND zone_id IS NOT NULL),
c AS (SELECT zone_id, count(*) AS n FROM r WHERE zone_id IN (SELECT zone_id FROM touched) GROUP BY zone_id),
s AS (SELECT z.*, c.n IS NOT NULL AS touched, greatest(0.0, 100.0 - 10.0 * coalesce(c.n, 0))::DOUBLE AS fresh
      FROM zones z LEFT JOIN c ON c.zone_id = z.zone_id)
SELECT zone_id,
       CASE WHEN touched THEN fresh ELSE safety_score END AS safety_score,
       CASE WHEN touched THEN CASE WHEN fresh < 40 THEN 1 ELSE 0 END ELSE is_high_risk END::INTEGER AS is_high_risk,
       touched
FROM s
