-- Distinct reports per UTC calendar day of created_at.
WITH r AS (SELECT DISTINCT report_id, created_at FROM incidents WHERE created_at IS NOT NULL)
SELECT created_at::DATE AS day, count(*)::BIGINT AS incident_count FROM r GROUP BY 1
