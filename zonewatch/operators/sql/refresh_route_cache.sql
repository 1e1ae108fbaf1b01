WITH stored AS (
    SELECT start_zone, end_zone, min(route_id) AS route_id, arg_min(safety_rate, route_id) AS before
    FROM routes GROUP BY ALL
), pairs AS (
    SELECT start_zone, end_zone FROM stored
    UNION
    SELECT start_zone, end_zone FROM trip_requests WHERE start_zone <> end_zone
), rated AS (
    SELECT p.*, s.route_id, s.before, (coalesce(a.safety_score, 0) + coalesce(b.safety_score, 0)) / 2 AS safety_rate
    FROM pairs p JOIN zones a ON a.zone_id = p.start_zone JOIN zones b ON b.zone_id = p.end_zone
    LEFT JOIN stored s ON s.start_zone = p.start_zone AND s.end_zone = p.end_zone
)
SELECT start_zone, end_zone,
    coalesce(route_id, (SELECT max(route_id) FROM routes)
        + row_number() OVER (PARTITION BY route_id IS NULL ORDER BY start_zone, end_zone)) AS route_id,
    safety_rate, TIMESTAMP '2025-07-01 00:00:00' AS last_calc,
    CASE WHEN route_id IS NULL THEN 'added' WHEN before = safety_rate THEN 'kept' ELSE 'updated' END AS change
FROM rated
