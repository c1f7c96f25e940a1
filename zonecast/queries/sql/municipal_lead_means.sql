SELECT if(grouping(zone) = 1, 'city', 'zone') AS grain, city, coalesce(zone, '') AS zone,
    count(*) AS declarations, avg(infra_impact_score) AS municipal_lead_raw,
    avg(lat) AS lat, avg(lon) AS lon
FROM municipal_load
GROUP BY GROUPING SETS ((city, zone), (city))
