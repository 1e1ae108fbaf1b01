-- Every logged incident search answered with its match total and page count.
WITH r AS (SELECT DISTINCT report_id, category, zone_id, status, description FROM incidents),
q AS (
  SELECT DISTINCT request_id, CASE WHEN contains(path, '?') THEN substr(path, strpos(path, '?') + 1) ELSE '' END AS qs
  FROM api_requests
  WHERE method = 'GET' AND split_part(path, '?', 1) = '/api/search/incidents'),
p AS (
  SELECT request_id,
         coalesce(url_decode(replace(regexp_extract('&' || qs, '&category=([^&]*)', 1), '+', ' ')), '') AS category,
         coalesce(url_decode(replace(regexp_extract('&' || qs, '&zone_id=([^&]*)', 1), '+', ' ')), '') AS zone_id,
         coalesce(url_decode(replace(regexp_extract('&' || qs, '&status=([^&]*)', 1), '+', ' ')), '') AS status,
         coalesce(url_decode(replace(regexp_extract('&' || qs, '&keyword=([^&]*)', 1), '+', ' ')), '') AS keyword,
         coalesce(url_decode(replace(regexp_extract('&' || qs, '&page=([^&]*)', 1), '+', ' ')), '') AS page,
         coalesce(url_decode(replace(regexp_extract('&' || qs, '&limit=([^&]*)', 1), '+', ' ')), '') AS lim
  FROM q),
s AS (
  SELECT request_id,
         CASE WHEN upper(category) IN ('THEFT', 'HARASSMENT', 'ACCIDENT', 'ROAD_HAZARD', 'SUSPICIOUS', 'WATERLOGGING', 'OTHER')
              THEN upper(category) END AS f_cat,
         TRY_CAST(nullif(regexp_extract(zone_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS f_zone,
         CASE WHEN upper(status) IN ('PENDING', 'OPEN', 'RESOLVED') THEN upper(status) END AS f_status,
         nullif(regexp_replace(keyword, '^\s+|\s+$', '', 'g'), '') AS f_kw,
         greatest(1, coalesce(nullif(TRY_CAST(nullif(regexp_extract(page, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0), 1)) AS pg,
         least(100, greatest(1, coalesce(nullif(TRY_CAST(nullif(regexp_extract(lim, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0), 10))) AS lm
  FROM p),
c AS (
  SELECT s.request_id, count(r.report_id) AS n
  FROM s LEFT JOIN r ON (s.f_cat IS NULL OR r.category = s.f_cat)
                    AND (s.f_zone IS NULL OR r.zone_id = s.f_zone)
                    AND (s.f_status IS NULL OR r.status = s.f_status)
                    AND (s.f_kw IS NULL OR upper(r.description) LIKE '%' || upper(s.f_kw) || '%')
  GROUP BY s.request_id)
SELECT s.request_id, c.n::BIGINT AS total_count, CAST(ceil(c.n / s.lm) AS BIGINT) AS total_pages,
       s.pg::INTEGER AS page, s.lm::INTEGER AS "limit"
FROM s JOIN c ON c.request_id = s.request_id
