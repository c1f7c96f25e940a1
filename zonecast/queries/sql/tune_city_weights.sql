WITH tied AS (
    SELECT *
    FROM weight_grid_correlations
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY city) - 1e-9
        AND max(correlation) OVER (PARTITION BY city) > -1 + 1e-9
), best AS (
    SELECT DISTINCT ON (city) * FROM tied ORDER BY city, municipal_pct, demand_pct
), cities AS (
    SELECT city, max(history_rows) AS history_rows
    FROM (
        SELECT city, count(*) AS history_rows FROM history_load GROUP BY city HAVING count(*) >= 4
        UNION ALL
        SELECT 'default', 0
    )
    GROUP BY city
)
SELECT city, coalesce(municipal_pct, 45) / 100 AS w_municipal,
    coalesce(demand_pct, 35) / 100 AS w_demand,
    coalesce(undervaluation_pct, 20) / 100 AS w_undervaluation, correlation, history_rows
FROM cities
LEFT JOIN best USING (city)
