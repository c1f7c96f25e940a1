SELECT zoom, floor((lon + 180) / 360 * 2 ** zoom)::INT AS tile_x,
    floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** zoom)::INT AS tile_y,
    count(*) AS row_count, count(DISTINCT (city, zone)) AS zone_count,
    avg(growth_velocity_score) AS mean_score, max(growth_velocity_score) AS max_score,
    count(*) FILTER (hotspot_tier = 'High-Growth') AS high_growth_rows
FROM score_run, (VALUES (6), (9), (12)) zooms (zoom)
WHERE lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180
GROUP BY ALL
