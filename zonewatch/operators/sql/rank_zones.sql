-- Rank by stored score, safest first, NULL as the largest value, ties sharing a rank.
SELECT zone_id, area_name, safety_score,
       rank() OVER (ORDER BY safety_score DESC NULLS FIRST)::INTEGER AS safety_rank
FROM zones
