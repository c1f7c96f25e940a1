SELECT later.month_start,
    if(earlier.zone IS NULL, 'Absent', coalesce(earlier.zone_tier, 'Unrated')) AS from_tier,
    coalesce(later.zone_tier, 'Unrated') AS to_tier, count(*) AS zone_count,
    round(max(later.zone_score - earlier.zone_score), 2) AS largest_rise
FROM monthly_score_backfill later
LEFT JOIN monthly_score_backfill earlier
    ON earlier.city = later.city AND earlier.zone = later.zone
    AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
GROUP BY ALL
