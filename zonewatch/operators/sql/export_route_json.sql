-- One JSON document per listed route with nested ends and explicit nulls.
SELECT r.route_id,
       json_object('route_id', r.route_id, 'safety_rate', r.safety_rate,
                   'last_calc', strftime(r.last_calc, '%Y-%m-%dT%H:%M:%S.%f'),
                   'start_zone', json_object('id', s.zone_id, 'name', s.area_name, 'is_high_risk', s.is_high_risk),
                   'end_zone', json_object('id', e.zone_id, 'name', e.area_name, 'is_high_risk', e.is_high_risk))::VARCHAR AS json
FROM routes r JOIN zones s ON s.zone_id = r.start_zone JOIN zones e ON e.zone_id = r.end_zone
