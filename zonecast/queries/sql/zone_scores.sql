WITH zones AS (
    SELECT city, zone, lat, lon, count(*) AS row_count,
        sum(round(growth_velocity_score * 100)::HUGEINT) AS hundredths,
        min(growth_velocity_score) AS min_score, max(growth_velocity_score) AS max_score
    FROM score_run
    GROUP BY ALL
)
SELECT city, zone, lat, lon, row_count,
    sign(hundredths) * ((2 * abs(hundredths) + row_count) // (2 * row_count)) / 100 AS zone_score,
    min_score, max_score,
    CASE WHEN zone_score <= -1 THEN NULL WHEN zone_score <= 33 THEN 'Monitor'
        WHEN zone_score <= 66 THEN 'Emerging' WHEN zone_score <= 100 THEN 'High-Growth' END
        AS zone_tier
FROM zones
