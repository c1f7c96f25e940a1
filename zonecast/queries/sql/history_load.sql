WITH cells AS (
    SELECT history_id, as_of,
        CASE WHEN COLUMNS('^(city|zone)$')
                NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
            THEN COLUMNS('^(city|zone)$') END AS '\1',
        try_cast(regexp_extract(
            COLUMNS('^(.*_(?:raw|density|absorption|volume|velocity|24m))$'),
            '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
        ) AS DOUBLE) AS '\1'
    FROM historical_roi
)
SELECT history_id, as_of, coalesce(city, 'default') AS city, zone, municipal_lead_raw,
    listing_density, rental_absorption, search_volume, pricing_velocity, undervaluation_raw,
    observed_roi_24m
FROM cells
WHERE zone IS NOT NULL
    AND isfinite(municipal_lead_raw) AND isfinite(listing_density) AND isfinite(rental_absorption)
    AND isfinite(search_volume) AND isfinite(pricing_velocity) AND isfinite(undervaluation_raw)
    AND isfinite(observed_roi_24m)
