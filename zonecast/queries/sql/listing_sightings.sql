SELECT *, date_trunc('month', scraped_at) AS month
FROM market_load
WHERE portal IS NOT NULL AND property_title IS NOT NULL AND area_sqft IS NOT NULL
    AND price_current > 0
