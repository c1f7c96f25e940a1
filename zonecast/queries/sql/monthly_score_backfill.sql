WITH zones AS (
    SELECT month_start, city, zone, count(*) AS row_count,
        sum(round_even(
            100 * (w_municipal * m + w_demand * d + w_undervaluation * u) * 100, 0
        )::HUGEINT) AS hundredths
    FROM monthly_components
    GROUP BY ALL
)
SELECT month_start, city, zone, row_count,
    sign(hundredths) * ((2 * abs(hundredths) + row_count) // (2 * row_count)) / 100 AS zone_score,
    CASE WHEN zone_score <= -1 THEN NULL WHEN zone_score <= 33 THEN 'Monitor'
        WHEN zone_score <= 66 THEN 'Emerging' WHEN zone_score <= 100 THEN 'High-Growth' END
        AS zone_tier
FROM zones
