WITH fetches AS (
    SELECT *, coalesce(http_status < 400 AND html IS NOT NULL, false) AS good,
        bool_or(good) OVER (
            PARTITION BY source_kind, url ORDER BY fetched_at DESC, fetch_id DESC
        ) AS recovered
    FROM portal_pages
)
SELECT source_kind, url, count(*) AS fetches, count(*) FILTER (NOT good) AS failures,
    max(fetched_at) FILTER (good) AS last_good_at,
    count(*) FILTER (NOT recovered) AS failures_since_good
FROM fetches
GROUP BY ALL
