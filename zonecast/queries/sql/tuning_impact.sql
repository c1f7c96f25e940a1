SELECT saved.city, count(*) AS row_count, avg(saved.growth_velocity_score) AS saved_mean,
    avg(tuned.growth_velocity_score) AS tuned_mean,
    count(*) FILTER (tuned.growth_velocity_score > saved.growth_velocity_score) AS rows_up,
    count(*) FILTER (tuned.growth_velocity_score < saved.growth_velocity_score) AS rows_down,
    count(*) FILTER (tuned.hotspot_tier IS DISTINCT FROM saved.hotspot_tier) AS tier_changes,
    round(max(abs(tuned.growth_velocity_score - saved.growth_velocity_score)), 2) AS largest_change
FROM score_run saved
JOIN tune_and_score_run tuned USING (row_id)
GROUP BY saved.city
