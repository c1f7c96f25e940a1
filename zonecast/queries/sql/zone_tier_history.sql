WITH months AS (
    SELECT *, coalesce(zone_tier, 'Unrated') AS tier,
        row_number() OVER (PARTITION BY city, zone ORDER BY month_start)
        - row_number() OVER (PARTITION BY city, zone, zone_tier ORDER BY month_start) AS run
    FROM monthly_score_backfill
)
SELECT city, zone, min(month_start) AS valid_from,
    lead(min(month_start)) OVER (PARTITION BY city, zone ORDER BY min(month_start)) AS valid_to,
    tier, count(*)::INT AS months_scored, arg_min(zone_score, month_start) AS opening_score
FROM months
GROUP BY city, zone, tier, run
