-- Alerts of zones 1 to 20 (and -1) with the zone name.
SELECT a.alert_id, a.zone_id, a.report_id, a.message, a.severity, a.broadcast, z.area_name
FROM alerts a JOIN zones z ON z.zone_id = a.zone_id
WHERE a.zone_id IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, -1)
