WITH weighted AS (
    SELECT f.*,
        coalesce(own.w_municipal, fallback.w_municipal, 0.45) AS w_municipal,
        coalesce(own.w_demand, fallback.w_demand, 0.35) AS w_demand,
        coalesce(own.w_undervaluation, fallback.w_undervaluation, 0.20) AS w_undervaluation
    FROM scaled_features f
    LEFT JOIN newest_weights own ON own.city = f.city
    LEFT JOIN newest_weights fallback ON fallback.city = 'default'
), scored AS (
    SELECT *,
        round_even(100 * (w_municipal * m + w_demand * d + w_undervaluation * u) * 100, 0) / 100
            AS s
    FROM weighted
)
SELECT row_id, city, zone, lat, lon, municipal_lead_raw, listing_density, rental_absorption,
    search_volume, pricing_velocity, undervaluation_raw, w_municipal, w_demand, w_undervaluation,
    s AS growth_velocity_score,
    CASE WHEN s <= -1 THEN NULL WHEN s <= 33 THEN 'Monitor'
        WHEN s <= 66 THEN 'Emerging' WHEN s <= 100 THEN 'High-Growth' END AS hotspot_tier,
    round_even(s * (1 + 24 / 60 * 0.40::DOUBLE) * 100, 0) / 100 AS projection_24m,
    round_even(s * (1 + 36 / 60 * 0.40::DOUBLE) * 100, 0) / 100 AS projection_36m,
    round_even(s * (1 + 48 / 60 * 0.40::DOUBLE) * 100, 0) / 100 AS projection_48m,
    round_even(s * (1 + 60 / 60 * 0.40::DOUBLE) * 100, 0) / 100 AS projection_60m
FROM scored
