WITH months AS (
    SELECT city, zone, date_trunc('month', scraped_at)::DATE AS month_start, count(*) AS row_count,
        median(price_psf_current) AS median_psf
    FROM market_load
    WHERE price_psf_current > 0
    GROUP BY ALL
)
SELECT later.*, earlier.median_psf AS median_psf_12m_ago,
    (later.median_psf - earlier.median_psf) / earlier.median_psf AS observed_velocity
FROM months later
LEFT JOIN months earlier
    ON earlier.city = later.city AND earlier.zone = later.zone
    AND earlier.month_start + INTERVAL 12 MONTH = later.month_start
