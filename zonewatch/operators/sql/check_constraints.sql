-- Every breach of the stored tables' declared rules.
WITH b AS (
  SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key, unnest(list_filter([
      CASE WHEN user_id IS NULL THEN 'not_null:user_id' END, CASE WHEN full_name IS NULL THEN 'not_null:full_name' END,
      CASE WHEN email IS NULL THEN 'not_null:email' END, CASE WHEN phone IS NULL THEN 'not_null:phone' END,
      CASE WHEN role IS NULL THEN 'not_null:role' END, CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
      CASE WHEN strlen(full_name) > 100 THEN 'too_long:full_name' END, CASE WHEN strlen(email) > 150 THEN 'too_long:email' END,
      CASE WHEN strlen(phone) > 20 THEN 'too_long:phone' END, CASE WHEN strlen(role) > 20 THEN 'too_long:role' END,
      CASE WHEN role NOT IN ('PUBLIC_USER', 'ADMIN') THEN 'check:role' END], lambda x: x IS NOT NULL)) AS rule
  FROM users
  UNION ALL
  SELECT 'zones', CAST(zone_id AS VARCHAR), unnest(list_filter([
      CASE WHEN zone_id IS NULL THEN 'not_null:zone_id' END, CASE WHEN area_name IS NULL THEN 'not_null:area_name' END,
      CASE WHEN latitude IS NULL THEN 'not_null:latitude' END, CASE WHEN longitude IS NULL THEN 'not_null:longitude' END,
      CASE WHEN strlen(area_name) > 100 THEN 'too_long:area_name' END,
      CASE WHEN is_high_risk NOT IN (0, 1) THEN 'check:is_high_risk' END], lambda x: x IS NOT NULL))
  FROM zones
  UNION ALL
  SELECT 'incidents', CAST(report_id AS VARCHAR), unnest(list_filter([
      CASE WHEN report_id IS NULL THEN 'not_null:report_id' END, CASE WHEN category IS NULL THEN 'not_null:category' END,
      CASE WHEN description IS NULL THEN 'not_null:description' END,
      CASE WHEN strlen(category) > 50 THEN 'too_long:category' END, CASE WHEN strlen(description) > 1000 THEN 'too_long:description' END,
      CASE WHEN strlen(status) > 20 THEN 'too_long:status' END,
      CASE WHEN is_anon NOT IN (0, 1) THEN 'check:is_anon' END,
      CASE WHEN category NOT IN ('THEFT', 'HARASSMENT', 'ACCIDENT', 'ROAD_HAZARD', 'SUSPICIOUS', 'WATERLOGGING', 'OTHER') THEN 'check:category' END,
      CASE WHEN status NOT IN ('PENDING', 'OPEN', 'RESOLVED') THEN 'check:status' END], lambda x: x IS NOT NULL))
  FROM incidents
  UNION ALL
  SELECT 'contacts', CAST(contact_id AS VARCHAR), unnest(list_filter([
      CASE WHEN contact_id IS NULL THEN 'not_null:contact_id' END, CASE WHEN user_id IS NULL THEN 'not_null:user_id' END,
      CASE WHEN name IS NULL THEN 'not_null:name' END, CASE WHEN phone IS NULL THEN 'not_null:phone' END,
      CASE WHEN relation IS NULL THEN 'not_null:relation' END,
      CASE WHEN strlen(name) > 100 THEN 'too_long:name' END, CASE WHEN strlen(phone) > 20 THEN 'too_long:phone' END,
      CASE WHEN strlen(relation) > 50 THEN 'too_long:relation' END], lambda x: x IS NOT NULL))
  FROM contacts
  UNION ALL
  SELECT 'alerts', CAST(alert_id AS VARCHAR), unnest(list_filter([
      CASE WHEN alert_id IS NULL THEN 'not_null:alert_id' END, CASE WHEN zone_id IS NULL THEN 'not_null:zone_id' END,
      CASE WHEN message IS NULL THEN 'not_null:message' END, CASE WHEN severity IS NULL THEN 'not_null:severity' END,
      CASE WHEN strlen(message) > 500 THEN 'too_long:message' END, CASE WHEN strlen(severity) > 20 THEN 'too_long:severity' END,
      CASE WHEN severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL') THEN 'check:severity' END], lambda x: x IS NOT NULL))
  FROM alerts
  UNION ALL
  SELECT 'routes', CAST(route_id AS VARCHAR), unnest(list_filter([
      CASE WHEN route_id IS NULL THEN 'not_null:route_id' END, CASE WHEN start_zone IS NULL THEN 'not_null:start_zone' END,
      CASE WHEN end_zone IS NULL THEN 'not_null:end_zone' END, CASE WHEN safety_rate IS NULL THEN 'not_null:safety_rate' END],
      lambda x: x IS NOT NULL))
  FROM routes),
pk AS (
  SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
  UNION ALL SELECT 'zones', CAST(zone_id AS VARCHAR) FROM zones WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) > 1
  UNION ALL SELECT 'incidents', CAST(report_id AS VARCHAR) FROM incidents WHERE report_id IS NOT NULL GROUP BY report_id HAVING count(*) > 1
  UNION ALL SELECT 'contacts', CAST(contact_id AS VARCHAR) FROM contacts WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING count(*) > 1
  UNION ALL SELECT 'alerts', CAST(alert_id AS VARCHAR) FROM alerts WHERE alert_id IS NOT NULL GROUP BY alert_id HAVING count(*) > 1
  UNION ALL SELECT 'routes', CAST(route_id AS VARCHAR) FROM routes WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) > 1),
ue AS (
  SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key FROM users
  WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1))
SELECT DISTINCT table_name, key, rule FROM b
UNION SELECT table_name, key, 'primary_key' FROM pk
UNION SELECT table_name, key, 'unique_email' FROM ue
