WITH raw AS (
    SELECT row_id,
        CASE WHEN city NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
            THEN city ELSE 'default' END AS city
    FROM market_metrics
)
SELECT raw.city, count(*) AS raw_rows, count(*) - count(m.row_id) AS incomplete_rows,
    count(*) FILTER (match_level = 'zone') AS zone_matched_rows,
    count(*) FILTER (match_level = 'city') AS city_matched_rows,
    count(m.row_id) - count(f.row_id) AS unmatched_rows,
    CASE WHEN raw.city IN (SELECT city FROM newest_weights) THEN 'city'
        WHEN 'default' IN (SELECT city FROM newest_weights) THEN 'default'
        ELSE 'built_in' END AS weights_from
FROM raw
LEFT JOIN market_load m ON m.row_id = raw.row_id
LEFT JOIN zone_features f ON f.row_id = raw.row_id
GROUP BY raw.city
