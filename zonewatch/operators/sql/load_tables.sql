-- Rows read, rows after collapsing exact copies, and distinct keys, per stored table.
SELECT 'zones' AS table_name, (SELECT count(*) FROM zones)::BIGINT AS input_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM zones))::BIGINT AS output_rows,
       (SELECT count(DISTINCT zone_id) FROM zones)::BIGINT AS distinct_keys
UNION ALL SELECT 'users', (SELECT count(*) FROM users), (SELECT count(*) FROM (SELECT DISTINCT * FROM users)),
       (SELECT count(DISTINCT user_id) FROM users)
UNION ALL SELECT 'incidents', (SELECT count(*) FROM incidents), (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents)),
       (SELECT count(DISTINCT report_id) FROM incidents)
UNION ALL SELECT 'contacts', (SELECT count(*) FROM contacts), (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)),
       (SELECT count(DISTINCT contact_id) FROM contacts)
UNION ALL SELECT 'alerts', (SELECT count(*) FROM alerts), (SELECT count(*) FROM (SELECT DISTINCT * FROM alerts)),
       (SELECT count(DISTINCT alert_id) FROM alerts)
UNION ALL SELECT 'routes', (SELECT count(*) FROM routes), (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)),
       (SELECT count(DISTINCT route_id) FROM routes)
