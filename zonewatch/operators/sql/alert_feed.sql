-- Alerts in known zones with the zone name.
SELECT a.alert_id, a.zone_id, a.report_id, a.message, a.severity, a.broadcast, z.area_name
FROM alerts a JOIN zones z ON z.zone_id = a.zone_id
