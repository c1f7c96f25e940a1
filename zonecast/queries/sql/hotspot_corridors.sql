WITH RECURSIVE hot AS (
    SELECT city, zone, zone_score
    FROM zone_scores
    JOIN zone_positions USING (city, zone)
    WHERE zone_tier = 'High-Growth'
), reached AS (
    SELECT city AS start_city, zone AS start_zone, city, zone, zone_score FROM hot
    UNION
    SELECT start_city, start_zone, hot.city, hot.zone, hot.zone_score
    FROM reached
    JOIN neighbouring_zones USING (city, zone)
    JOIN hot ON hot.city = other_city AND hot.zone = other_zone
)
SELECT start_city AS city, start_zone AS zone,
    first(r.city ORDER BY zone_score DESC, r.city, r.zone) AS lead_city,
    first(r.zone ORDER BY zone_score DESC, r.city, r.zone) AS lead_zone,
    count(*) AS corridor_zones, avg(zone_score) AS corridor_score
FROM reached r
GROUP BY start_city, start_zone
