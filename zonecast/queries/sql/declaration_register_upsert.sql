SELECT city, zone, declaration_type, announced_date, declaration_id, lat, lon, infra_impact_score,
    min(scraped_at) OVER (PARTITION BY city, zone, declaration_type, announced_date) AS first_seen,
    scraped_at AS last_seen
FROM municipal_load
WHERE declaration_type IS NOT NULL AND announced_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, zone, declaration_type, announced_date
    ORDER BY scraped_at DESC, declaration_id DESC
) = 1
