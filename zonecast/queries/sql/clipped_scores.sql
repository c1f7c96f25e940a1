WITH cells AS (
    UNPIVOT (SELECT * FROM zone_features)
    ON municipal_lead_raw, listing_density, rental_absorption, search_volume,
        pricing_velocity, undervaluation_raw
    INTO NAME signal VALUE x
), bounds AS (
    SELECT signal, list(x ORDER BY x)[(count(*) + 99) // 100] AS low,
        list(x ORDER BY x)[(99 * count(*) + 99) // 100] AS high
    FROM cells
    GROUP BY signal
), clipped AS (
    SELECT row_id,
        map_from_entries(list(
            (signal, coalesce((least(greatest(x, low), high) - low) / nullif(high - low, 0), 0))
        )) AS scaled,
        (count(*) FILTER (low - x > 1e-9 * abs(low) OR x - high > 1e-9 * abs(high)))::INT
            AS clipped_signals
    FROM cells
    JOIN bounds USING (signal)
    GROUP BY row_id
), components AS (
    SELECT *, scaled['municipal_lead_raw'] AS m, scaled['undervaluation_raw'] AS u,
        0.30 * scaled['listing_density'] + 0.30 * scaled['rental_absorption']
        + 0.25 * scaled['search_volume'] + 0.15 * scaled['pricing_velocity'] AS d
    FROM clipped
)
SELECT row_id, city, zone,
    round_even(100 * (w_municipal * m + w_demand * d + w_undervaluation * u) * 100, 0) / 100
        AS clipped_score,
    CASE WHEN clipped_score <= -1 THEN NULL WHEN clipped_score <= 33 THEN 'Monitor'
        WHEN clipped_score <= 66 THEN 'Emerging' WHEN clipped_score <= 100 THEN 'High-Growth' END
        AS clipped_tier,
    clipped_signals
FROM components
JOIN score_run USING (row_id)
