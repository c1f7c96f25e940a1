WITH announcements AS (
    SELECT city, zone, announced_date, max(infra_impact_score) AS max_impact
    FROM municipal_load
    WHERE announced_date IS NOT NULL
    GROUP BY ALL
), offers AS (
    SELECT city, zone, scraped_at::DATE AS day, price_psf_current AS price
    FROM market_load
    WHERE price_psf_current > 0
)
SELECT city, zone, announced_date, max_impact,
    count(*) FILTER (announced_date - day BETWEEN 1 AND 180) AS rows_before,
    count(*) FILTER (day - announced_date BETWEEN 1 AND 180) AS rows_after,
    avg(price) FILTER (announced_date - day BETWEEN 1 AND 180) AS psf_before,
    avg(price) FILTER (day - announced_date BETWEEN 1 AND 180) AS psf_after,
    psf_after / psf_before AS price_ratio
FROM announcements
LEFT JOIN offers USING (city, zone)
GROUP BY city, zone, announced_date, max_impact
