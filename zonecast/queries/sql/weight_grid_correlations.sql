WITH mixes AS (
    SELECT *, w_municipal * m + w_demand * d + w_undervaluation * u AS mix
    FROM scaled_history
    JOIN weight_grid ON true
)
SELECT city, municipal_pct, demand_pct, undervaluation_pct,
    CASE WHEN max(mix) - min(mix) > 1e-12 AND max(observed_roi_24m) > min(observed_roi_24m)
        THEN corr(mix, observed_roi_24m) ELSE -1 END AS correlation
FROM mixes
GROUP BY city, municipal_pct, demand_pct, undervaluation_pct
HAVING count(*) >= 4
