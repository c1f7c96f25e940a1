WITH usable AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY source_kind, url, html) AS first_fetched_at
    FROM portal_pages
    WHERE http_status < 400 AND html IS NOT NULL
)
SELECT source_kind, url, count(*) AS usable_fetches, count(DISTINCT html) AS versions,
    1 - count(DISTINCT html) / count(*) AS repeat_share, max(first_fetched_at) AS last_new_at
FROM usable
GROUP BY ALL
