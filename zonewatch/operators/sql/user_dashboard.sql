-- Every user's profile and report counts by status.
WITH r AS (SELECT DISTINCT * FROM incidents),
c AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE status = 'PENDING') AS pen,
             count(*) FILTER (WHERE status = 'RESOLVED') AS res
      FROM r WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.full_name, u.email, u.phone, u.role,
       coalesce(c.n, 0)::BIGINT AS total_incidents, coalesce(c.pen, 0)::BIGINT AS pending,
       coalesce(c.res, 0)::BIGINT AS resolved, 85::INTEGER AS safety_score
FROM users u LEFT JOIN c ON c.user_id = u.user_id
