WITH near AS (
    SELECT z.city, z.zone, infra_impact_score, d.city != z.city OR d.zone != z.zone AS is_foreign
    FROM zone_positions z
    JOIN placed_declarations d ON d.lat BETWEEN z.lat - 0.02 AND z.lat + 0.02
    WHERE located AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(z.lat - d.lat) / 2), 2)
        + cos(radians(z.lat)) * cos(radians(d.lat)) * pow(sin(radians(z.lon - d.lon) / 2), 2))))
        <= 2
)
SELECT city, zone, count(is_foreign) AS nearby_rows, count(*) FILTER (is_foreign) AS foreign_rows,
    avg(infra_impact_score) AS nearby_lead, max(infra_impact_score) AS max_impact
FROM zone_positions
LEFT JOIN near USING (city, zone)
GROUP BY ALL
