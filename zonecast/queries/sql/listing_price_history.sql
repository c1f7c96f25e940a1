WITH steps AS (
    SELECT *, price_current - lag(price_current) OVER (
        PARTITION BY portal, city, zone, property_title, area_sqft ORDER BY scraped_at, row_id
    ) AS change
    FROM listing_sightings
)
SELECT portal, city, zone, property_title, area_sqft, count(*) AS sightings,
    count(DISTINCT month)::INT AS months_seen,
    min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
    first(price_current ORDER BY scraped_at, row_id) AS first_price,
    last(price_current ORDER BY scraped_at, row_id) AS last_price,
    count(*) FILTER (change < 0) AS price_cuts, count(*) FILTER (change > 0) AS price_rises
FROM steps
GROUP BY ALL
