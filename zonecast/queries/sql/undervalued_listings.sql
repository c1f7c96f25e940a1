WITH latest AS (
    SELECT *
    FROM listing_sightings
    QUALIFY row_number() OVER (
        PARTITION BY portal, city, zone, property_title, area_sqft
        ORDER BY scraped_at DESC, row_id DESC
    ) = 1
)
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY undervaluation_raw DESC, row_id))::INT AS place,
    row_id, zone, property_title, price_current, undervaluation_raw, zone_score
FROM latest
JOIN zone_features USING (row_id, city, zone)
JOIN zone_scores USING (city, zone)
WHERE zone_tier = 'High-Growth'
QUALIFY place <= 10
