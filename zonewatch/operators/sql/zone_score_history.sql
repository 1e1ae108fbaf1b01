-- Each zone's score after each day with reports.
WITH r AS (
  SELECT DISTINCT report_id, zone_id, CAST(created_at AS DATE) AS day FROM incidents WHERE zone_id IN (SELECT zone_id FROM zones)
),
d AS (SELECT zone_id, day, count(*) AS new_reports FROM r GROUP BY ALL),
t AS (
  SELECT a.zone_id, a.day, a.new_reports,
    (SELECT sum(b.new_reports) FROM d b WHERE b.zone_id = a.zone_id AND (b.day IS NULL OR b.day <= a.day)) AS total_reports
  FROM d a WHERE a.day IS NOT NULL
)
SELECT zone_id, day, new_reports, total_reports, greatest(0, 100 - 10 * total_reports)::DOUBLE AS safety_score,
  (total_reports > 6)::INT AS is_high_risk,
  total_reports > 6 AND row_number() OVER (PARTITION BY zone_id, total_reports > 6 ORDER BY day) = 1 AS turned_high_risk
FROM t
