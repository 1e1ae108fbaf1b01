-- Anonymous reports in known zones.
WITH r AS (SELECT DISTINCT * FROM incidents)
SELECT r.report_id, r.zone_id, z.area_name, r.category, r.description, r.upvotes, r.status, r.created_at,
       'Anonymous User' AS reporter_name
FROM r JOIN zones z ON z.zone_id = r.zone_id WHERE r.is_anon = 1
