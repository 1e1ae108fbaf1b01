-- Alerts by severity for every zone, and whether they disagree with the stored flag.
WITH c AS (
  SELECT z.zone_id, z.area_name, z.is_high_risk,
    count(*) FILTER (severity = 'LOW') AS low, count(*) FILTER (severity = 'MEDIUM') AS medium,
    count(*) FILTER (severity = 'HIGH') AS high, count(*) FILTER (severity = 'CRITICAL') AS critical,
    count(*) FILTER (severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')) AS other, count(severity) AS total
  FROM zones z LEFT JOIN alerts a USING (zone_id)
  GROUP BY ALL
)
SELECT *, CASE WHEN is_high_risk = 1 AND total = 0 THEN 'flagged_without_alerts'
  WHEN is_high_risk IS DISTINCT FROM 1 AND total > 0 THEN 'alerted_not_flagged' END AS mismatch
FROM c
