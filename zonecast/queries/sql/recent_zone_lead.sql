WITH dated AS (
    SELECT *, announced_date > (max(last_seen) OVER ())::DATE - 365 AS recent
    FROM declaration_register_upsert
)
SELECT city, zone, count(*) FILTER (recent) AS recent_announcements,
    count(*) FILTER (NOT recent) AS earlier_announcements,
    avg(infra_impact_score) FILTER (recent) AS recent_lead,
    avg(infra_impact_score) FILTER (NOT recent) AS earlier_lead
FROM dated
GROUP BY ALL
