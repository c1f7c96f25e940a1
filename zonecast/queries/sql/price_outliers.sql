WITH centred AS (
    SELECT row_id, city, zone, price_psf_current,
        median(price_psf_current) OVER (PARTITION BY city, zone) AS median_psf
    FROM market_load
    WHERE price_psf_current > 0
    QUALIFY count(*) OVER (PARTITION BY city, zone) >= 10
)
SELECT *,
    median(abs(price_psf_current - median_psf)) OVER (PARTITION BY city, zone) AS median_deviation
FROM centred
QUALIFY abs(price_psf_current - median_psf) > 6 * median_deviation
