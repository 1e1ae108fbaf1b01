-- Reports whose user and zone both exist.
WITH r AS (SELECT DISTINCT * FROM incidents)
SELECT r.user_id, r.report_id, r.zone_id, z.area_name, r.category, r.description, r.is_anon, r.upvotes, r.status,
       r.created_at, 'Unknown' AS reporter_name
FROM r JOIN zones z ON z.zone_id = r.zone_id
WHERE r.user_id IN (SELECT user_id FROM users)
