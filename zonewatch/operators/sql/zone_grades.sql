-- A letter grade for every zone of zones or of reports; unknown zones get NULL.
WITH k AS (SELECT zone_id FROM zones UNION SELECT zone_id FROM incidents WHERE zone_id IS NOT NULL)
SELECT k.zone_id,
       CASE WHEN z.zone_id IS NULL THEN NULL
            WHEN z.safety_score >= 80 THEN 'A' WHEN z.safety_score >= 60 THEN 'B'
            WHEN z.safety_score >= 40 THEN 'C' ELSE 'D' END AS grade
FROM k LEFT JOIN zones z ON z.zone_id = k.zone_id
