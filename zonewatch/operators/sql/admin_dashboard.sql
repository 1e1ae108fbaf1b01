-- One row of administrator totals.
WITH r AS (SELECT DISTINCT * FROM incidents)
SELECT (SELECT count(*) FROM users)::BIGINT AS total_users,
       (SELECT count(*) FROM r)::BIGINT AS total_incidents,
       (SELECT count(*) FROM r WHERE status = 'OPEN')::BIGINT AS open_incidents,
       (SELECT count(*) FROM r WHERE status = 'RESOLVED')::BIGINT AS resolved_incidents
