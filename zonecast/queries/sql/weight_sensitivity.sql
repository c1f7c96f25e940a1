WITH zones AS (
    SELECT city, zone, avg(m) AS m, avg(d) AS d, avg(u) AS u FROM scaled_features GROUP BY ALL
), scored AS (
    SELECT city, zone, 100 * (w_municipal * m + w_demand * d + w_undervaluation * u) AS score
    FROM zones
    JOIN weight_grid ON true
)
SELECT city, zone, min(score) AS lowest_score, max(score) AS highest_score,
    (count(*) FILTER (score > 66))::INT AS high_growth_triples,
    (count(*) FILTER (score <= 33))::INT AS monitor_triples
FROM scored
GROUP BY ALL
