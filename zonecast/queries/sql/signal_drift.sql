WITH cells AS (
    UNPIVOT (
        SELECT *, 1 AS past FROM history_load
        UNION ALL BY NAME
        SELECT *, 0 AS past FROM zone_features
    )
    ON municipal_lead_raw, listing_density, rental_absorption, search_volume,
        pricing_velocity, undervaluation_raw
    INTO NAME signal VALUE x
), shares AS (
    SELECT *,
        sum(past) OVER so_far / nullif(sum(past) OVER whole, 0)
        - sum(1 - past) OVER so_far / nullif(sum(1 - past) OVER whole, 0) AS gap,
        x NOT BETWEEN min(x) FILTER (past = 1) OVER whole AND max(x) FILTER (past = 1) OVER whole
            AS outside
    FROM cells
    WINDOW whole AS (PARTITION BY signal), so_far AS (PARTITION BY signal ORDER BY x)
)
SELECT signal, avg(x) FILTER (past = 1) AS history_mean, avg(x) FILTER (past = 0) AS current_mean,
    max(abs(gap)) AS largest_gap, avg(outside::INT) FILTER (past = 0) AS outside_share
FROM unnest([
    'municipal_lead_raw', 'listing_density', 'rental_absorption', 'search_volume',
    'pricing_velocity', 'undervaluation_raw'
]) signals (signal)
LEFT JOIN shares USING (signal)
GROUP BY signal
