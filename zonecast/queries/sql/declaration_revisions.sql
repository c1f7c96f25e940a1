SELECT city, zone, declaration_type, announced_date,
    min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
    first(infra_impact_score ORDER BY scraped_at, declaration_id) AS first_impact,
    last(infra_impact_score ORDER BY scraped_at, declaration_id) AS last_impact,
    min(infra_impact_score) AS lowest_impact, max(infra_impact_score) AS highest_impact
FROM municipal_load
WHERE declaration_type IS NOT NULL AND announced_date IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT infra_impact_score) > 1
