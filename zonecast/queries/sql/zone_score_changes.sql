WITH points AS (
    SELECT month_start, city, zone, avg(100 * w_municipal * m) AS m, avg(100 * w_demand * d) AS d,
        avg(100 * w_undervaluation * u) AS u
    FROM monthly_components
    GROUP BY ALL
)
SELECT later.month_start, later.city, later.zone,
    (later.m + later.d + later.u) - (earlier.m + earlier.d + earlier.u) AS score_change,
    later.m - earlier.m AS municipal_points_change,
    later.d - earlier.d AS demand_points_change,
    later.u - earlier.u AS undervaluation_points_change
FROM points later
JOIN points earlier
    ON earlier.city = later.city AND earlier.zone = later.zone
    AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
