SELECT city,
    DATE '1970-01-01' + 7 * (floor((scraped_at::DATE - DATE '1970-01-01') / 7) - weeks_back)::INT
        AS window_start,
    count(*) AS row_count, avg(price_psf_current) FILTER (price_psf_current > 0) AS mean_psf,
    avg(rental_absorption) AS mean_absorption
FROM market_load, range(4) weeks (weeks_back)
GROUP BY ALL
