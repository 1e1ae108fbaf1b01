-- Reports in known zones with zone name, score and masked reporter.
WITH r AS (SELECT DISTINCT * FROM incidents)
SELECT r.report_id, r.zone_id, z.area_name, z.safety_score, r.category, r.description, r.is_anon, r.upvotes,
       r.status, r.created_at,
       CASE WHEN r.is_anon = 1 THEN 'Anonymous User' ELSE coalesce(u.full_name, 'Unknown') END AS reporter_name
FROM r JOIN zones z ON z.zone_id = r.zone_id LEFT JOIN users u ON u.user_id = r.user_id
