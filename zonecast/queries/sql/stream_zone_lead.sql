SELECT city, zone, count(*) AS declarations, avg(infra_impact_score) AS municipal_lead_raw,
    avg(lat) AS lat, avg(lon) AS lon, max(scraped_at) AS last_scraped_at
FROM (SELECT DISTINCT * FROM municipal_load)
GROUP BY ALL
