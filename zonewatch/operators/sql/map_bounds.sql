-- Bounding box of placeable zones when at least two exist.
SELECT min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lng, max(longitude) AS max_lng,
       count(*)::BIGINT AS zone_count
FROM zones
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
HAVING count(*) >= 2
