-- Page 2 of 25 of the standard search, by upvotes then newest.
WITH r AS (SELECT DISTINCT * FROM incidents),
m AS (
  SELECT r.*, z.area_name,
         CASE WHEN r.is_anon = 1 THEN 'Anonymous User' ELSE coalesce(u.full_name, 'Unknown') END AS reporter
  FROM r JOIN zones z ON z.zone_id = r.zone_id LEFT JOIN users u ON u.user_id = r.user_id
  WHERE r.category = 'THEFT'),
o AS (SELECT *, row_number() OVER (ORDER BY upvotes DESC NULLS FIRST, created_at DESC NULLS FIRST, report_id ASC) AS position FROM m)
SELECT position::BIGINT AS position, report_id, category, description, status, upvotes, created_at, zone_id,
       area_name, reporter
FROM o WHERE position BETWEEN 26 AND 50
