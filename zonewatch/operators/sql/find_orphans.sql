-- Child rows whose non-NULL reference has no parent, for all seven references.
SELECT DISTINCT 'incidents' AS child_table, report_id AS child_key, 'user_id' AS fk_column, user_id AS fk_value
  FROM incidents WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION
SELECT DISTINCT 'incidents', report_id, 'zone_id', zone_id
  FROM incidents WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)
UNION
SELECT DISTINCT 'contacts', contact_id, 'user_id', user_id
  FROM contacts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION
SELECT DISTINCT 'alerts', alert_id, 'zone_id', zone_id
  FROM alerts WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)
UNION
SELECT DISTINCT 'alerts', alert_id, 'report_id', report_id
  FROM alerts WHERE report_id IS NOT NULL AND report_id NOT IN (SELECT report_id FROM incidents WHERE report_id IS NOT NULL)
UNION
SELECT DISTINCT 'routes', route_id, 'start_zone', start_zone
  FROM routes WHERE start_zone IS NOT NULL AND start_zone NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)
UNION
SELECT DISTINCT 'routes', route_id, 'end_zone', end_zone
  FROM routes WHERE end_zone IS NOT NULL AND end_zone NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)
