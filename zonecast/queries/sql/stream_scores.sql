WITH cells AS (
    UNPIVOT (SELECT * FROM history_load UNION ALL BY NAME SELECT * FROM zone_features)
    ON municipal_lead_raw, listing_density, rental_absorption, search_volume,
        pricing_velocity, undervaluation_raw
    INTO NAME signal VALUE x
), bounds AS (
    SELECT signal, min(x) AS low, max(x) AS high FROM cells WHERE row_id IS NULL GROUP BY signal
), clipped AS (
    SELECT row_id,
        map_from_entries(list(
            (signal, least(greatest(coalesce((x - low) / nullif(high - low, 0), 0), 0), 1))
        )) AS scaled
    FROM cells
    LEFT JOIN bounds USING (signal)
    WHERE row_id IS NOT NULL
    GROUP BY row_id
), scored AS (
    SELECT row_id, scaled['municipal_lead_raw'] AS m, scaled['undervaluation_raw'] AS u,
        0.30 * scaled['listing_density'] + 0.30 * scaled['rental_absorption']
        + 0.25 * scaled['search_volume'] + 0.15 * scaled['pricing_velocity'] AS d,
        round_even(100 * (w_municipal * m + w_demand * d + w_undervaluation * u) * 100, 0) / 100
            AS s
    FROM clipped
    JOIN score_run USING (row_id)
)
SELECT row_id, scraped_at, city, zone, s AS growth_velocity_score,
    CASE WHEN s <= -1 THEN NULL WHEN s <= 33 THEN 'Monitor'
        WHEN s <= 66 THEN 'Emerging' WHEN s <= 100 THEN 'High-Growth' END AS hotspot_tier
FROM scored
JOIN market_load USING (row_id)
