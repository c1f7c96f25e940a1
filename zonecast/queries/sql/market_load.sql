WITH cells AS (
    SELECT row_id, scraped_at, declaration_type,
        CASE WHEN COLUMNS('^(city|zone|property_.*)$')
                NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
            THEN COLUMNS('^(city|zone|property_.*)$') END AS '\1',
        try_cast(regexp_extract(
            COLUMNS('^(listing_density|price_.*|rental_.*|search_volume|area_sqft)$'),
            '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
        ) AS DOUBLE) AS '\1'
    FROM market_metrics
)
SELECT row_id, scraped_at, coalesce(city, 'default') AS city, zone, listing_density,
    price_psf_current, price_psf_12m_ago, rental_yield, rental_absorption, search_volume,
    property_title, property_status,
    CASE WHEN isfinite(area_sqft) THEN area_sqft END AS area_sqft,
    CASE WHEN isfinite(price_current) THEN price_current END AS price_current,
    nullif(regexp_extract(declaration_type, '^Portal ([AB])', 1), '') AS portal
FROM cells
WHERE zone IS NOT NULL
    AND isfinite(listing_density) AND isfinite(price_psf_current) AND isfinite(price_psf_12m_ago)
    AND isfinite(rental_yield) AND isfinite(rental_absorption) AND isfinite(search_volume)
