WITH scored AS (
    SELECT *, round_even(100 * (0.45 * m + 0.35 * d + 0.20 * u) * 100, 0) / 100 AS score
    FROM scaled_history
), placed AS (
    SELECT *, ceil(10 * row_number() OVER (ORDER BY score, history_id) / count(*) OVER ()) AS decile
    FROM scored
)
SELECT decile::INT AS decile, count(*) AS row_count, min(score) AS min_score,
    max(score) AS max_score, avg(observed_roi_24m) AS mean_roi,
    count(*) FILTER (observed_roi_24m < 0) AS loss_rows
FROM placed
GROUP BY decile
