-- One row of report totals over distinct reports.
WITH r AS (SELECT DISTINCT * FROM incidents)
SELECT count(*)::BIGINT AS total_incidents,
       count(*) FILTER (WHERE status = 'RESOLVED')::BIGINT AS resolved_count,
       count(*) FILTER (WHERE status = 'PENDING')::BIGINT AS pending_count,
       count(*) FILTER (WHERE status = 'OPEN')::BIGINT AS open_count,
       count(*) FILTER (WHERE is_anon = 1)::BIGINT AS anonymous_count
FROM r
