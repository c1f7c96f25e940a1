SELECT (row_number() OVER (ORDER BY growth_velocity_score DESC, city, zone, row_id))::INT AS place,
    row_id, city, zone, growth_velocity_score, hotspot_tier
FROM score_run
QUALIFY place <= 5
