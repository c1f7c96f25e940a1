WITH centres AS (
    SELECT city, zone, median(lat) AS lat, median(lon) AS lon
    FROM placed_declarations
    WHERE located AND city != 'default'
    GROUP BY ALL
)
SELECT city, zone, c.lat, c.lon, count(*) FILTER (located) AS located_rows,
    count(*) FILTER (NOT located) AS unlocated_rows,
    count(*) FILTER (
        located AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.lat - d.lat) / 2), 2)
        + cos(radians(c.lat)) * cos(radians(d.lat)) * pow(sin(radians(c.lon - d.lon) / 2), 2))))
        > 25
    ) AS stray_rows
FROM centres c
JOIN placed_declarations d USING (city, zone)
GROUP BY ALL
