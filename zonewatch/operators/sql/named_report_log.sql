-- Named reports whose user and zone exist.
WITH r AS (SELECT DISTINCT * FROM incidents)
SELECT r.report_id, u.full_name, r.category, z.area_name, r.created_at
FROM r JOIN users u ON u.user_id = r.user_id JOIN zones z ON z.zone_id = r.zone_id
WHERE r.is_anon = 0
