-- Distinct reports per stored category value.
WITH r AS (SELECT DISTINCT * FROM incidents)
SELECT category, count(*)::BIGINT AS incident_count FROM r GROUP BY category
