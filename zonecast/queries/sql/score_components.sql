SELECT row_id, f.city, f.zone, m AS municipal_lead_norm, d AS demand_norm, u AS undervaluation_norm,
    100 * m * w_municipal AS municipal_points, 100 * d * w_demand AS demand_points,
    100 * u * w_undervaluation AS undervaluation_points
FROM scaled_features f
JOIN score_run USING (row_id)
