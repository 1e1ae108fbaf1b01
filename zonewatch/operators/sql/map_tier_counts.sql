-- Placeable zones per tier and the total of all zones.
WITH s AS (
  SELECT latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0 AS placed,
         CASE WHEN coalesce(is_high_risk = 1, false) THEN 'high'
              WHEN coalesce(safety_score, 0) < 60 THEN 'medium' ELSE 'safe' END AS tier
  FROM zones)
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE placed AND tier = 'high')::BIGINT AS high,
       count(*) FILTER (WHERE placed AND tier = 'medium')::BIGINT AS medium,
       count(*) FILTER (WHERE placed AND tier = 'safe')::BIGINT AS safe
FROM s
