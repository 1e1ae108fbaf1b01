-- Zone count, flagged count and mean score (NULL as 0) to one decimal.
SELECT count(*)::BIGINT AS zone_count, count(*) FILTER (WHERE is_high_risk = 1)::BIGINT AS high_risk_count,
       round(avg(coalesce(safety_score, 0.0)), 1)::DOUBLE AS mean_score
FROM zones
