-- The declarations, each marked as located or not.
SELECT *,
    lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND NOT (lat = 28.61 AND lon = 77.20) AND NOT (lat = 28.6139 AND lon = 77.2090) AS located
FROM municipal_load
