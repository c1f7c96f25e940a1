SELECT 'all' AS scope, '' AS city, count(*) AS row_count, avg(lat) AS lat, avg(lon) AS lon
FROM zone_features
UNION ALL
SELECT 'city', city, count(*), avg(lat), avg(lon)
FROM zone_features
GROUP BY city
