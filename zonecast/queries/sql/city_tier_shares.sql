SELECT city, coalesce(hotspot_tier, 'Unrated') AS tier, count(*) AS row_count,
    count(DISTINCT zone) AS zone_count,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS row_share,
    median(growth_velocity_score) AS median_score
FROM score_run
GROUP BY city, tier
