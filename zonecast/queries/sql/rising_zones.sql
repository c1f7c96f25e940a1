SELECT city, zone, zone_score, horizon_months,
    round_even(zone_score * (1 + horizon_months / 60 * 0.40::DOUBLE) * 100, 0) / 100 AS projection
FROM zone_scores, (VALUES (24), (36), (48), (60)) horizons (horizon_months)
WHERE zone_score <= 66 AND projection > 66
QUALIFY horizon_months = min(horizon_months) OVER (PARTITION BY city, zone)
