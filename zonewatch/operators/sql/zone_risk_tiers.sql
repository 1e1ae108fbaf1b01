-- Tier, radius, band and badge for every zone.
WITH s AS (SELECT zone_id, coalesce(safety_score, 0) AS sc, coalesce(is_high_risk = 1, false) AS flagged FROM zones),
t AS (SELECT *, CASE WHEN flagged THEN 'high' WHEN sc < 60 THEN 'medium' ELSE 'safe' END AS tier FROM s)
SELECT zone_id, tier,
       CASE tier WHEN 'high' THEN 600 WHEN 'medium' THEN 500 ELSE 450 END::INTEGER AS radius,
       CASE WHEN flagged OR sc < 40 THEN 'red' WHEN sc < 70 THEN 'amber' ELSE 'green' END AS band,
       CASE WHEN flagged THEN 'HIGH RISK' ELSE 'SAFE' END AS badge
FROM t
