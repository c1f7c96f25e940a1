SELECT DISTINCT declaration_id, city, zone, d.lat, d.lon, z.lat AS zone_lat, z.lon AS zone_lon
FROM municipal_load d
JOIN zone_positions z USING (city, zone)
WHERE 2 * 6371 * asin(sqrt(greatest(0, least(1, pow(sin(radians(z.lat - d.lat) / 2), 2)
        + cos(radians(z.lat)) * cos(radians(d.lat)) * pow(sin(radians(z.lon - d.lon) / 2), 2)))))
        > 25
    AND abs(d.lon) <= 90
    AND 2 * 6371 * asin(sqrt(greatest(0, least(1, pow(sin(radians(z.lat - d.lon) / 2), 2)
        + cos(radians(z.lat)) * cos(radians(d.lon)) * pow(sin(radians(z.lon - d.lat) / 2), 2)))))
        <= 25
