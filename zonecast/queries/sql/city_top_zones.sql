SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY zone_score DESC, row_count DESC, zone))::INT
        AS place,
    zone, zone_score, zone_tier, row_count
FROM zone_scores
QUALIFY place <= 5
