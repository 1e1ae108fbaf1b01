-- Users with more than one distinct report under their user_id.
WITH r AS (SELECT DISTINCT * FROM incidents)
SELECT u.user_id, u.full_name FROM users u
WHERE (SELECT count(*) FROM r WHERE r.user_id = u.user_id) > 1
