SELECT portal, city, zone, property_title, area_sqft, max(scraped_at) AS last_seen,
    last(price_current ORDER BY scraped_at, row_id) AS last_price, max(price_current) AS peak_price
FROM listing_sightings
GROUP BY ALL
HAVING 100 * last_price <= 95 * peak_price
