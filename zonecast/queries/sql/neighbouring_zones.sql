-- Every pair of zones at most 2 km apart, each zone with itself included.
SELECT a.city, a.zone, b.city AS other_city, b.zone AS other_zone
FROM zone_positions a
JOIN zone_positions b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))
    <= 2
