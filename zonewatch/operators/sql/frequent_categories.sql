-- Categories with more than two distinct reports.
WITH r AS (SELECT DISTINCT * FROM incidents)
SELECT category, count(*)::BIGINT AS incident_count FROM r GROUP BY category HAVING count(*) > 2
