WITH uses AS (
    SELECT *, year(as_of) = test_year AS is_test
    FROM history_load
    JOIN (SELECT DISTINCT year(as_of)::INT AS test_year FROM history_load)
        ON year(as_of) = test_year OR as_of <= make_date(test_year - 2, 1, 1)
), low AS (
    SELECT test_year, min(COLUMNS(* EXCLUDE test_year)) FROM uses WHERE NOT is_test GROUP BY 1
), high AS (
    SELECT test_year, max(COLUMNS(* EXCLUDE test_year)) FROM uses WHERE NOT is_test GROUP BY 1
), scaled AS (
    SELECT test_year, uses.city, uses.is_test, uses.observed_roi_24m,
        coalesce((uses.municipal_lead_raw - low.municipal_lead_raw)
            / nullif(high.municipal_lead_raw - low.municipal_lead_raw, 0), 0) AS m,
        0.30 * coalesce((uses.listing_density - low.listing_density)
            / nullif(high.listing_density - low.listing_density, 0), 0)
        + 0.30 * coalesce((uses.rental_absorption - low.rental_absorption)
            / nullif(high.rental_absorption - low.rental_absorption, 0), 0)
        + 0.25 * coalesce((uses.search_volume - low.search_volume)
            / nullif(high.search_volume - low.search_volume, 0), 0)
        + 0.15 * coalesce((uses.pricing_velocity - low.pricing_velocity)
            / nullif(high.pricing_velocity - low.pricing_velocity, 0), 0) AS d,
        coalesce((uses.undervaluation_raw - low.undervaluation_raw)
            / nullif(high.undervaluation_raw - low.undervaluation_raw, 0), 0) AS u
    FROM uses
    JOIN low USING (test_year)
    JOIN high USING (test_year)
), mixes AS (
    SELECT *, w_municipal * m + w_demand * d + w_undervaluation * u AS mix
    FROM scaled
    JOIN weight_grid ON true
), judged AS (
    SELECT test_year, city, is_test, w_municipal, w_demand, w_undervaluation,
        municipal_pct = 45 AND demand_pct = 35 AS is_built_in, count(*) AS n,
        CASE WHEN max(mix) - min(mix) > 1e-12 AND max(observed_roi_24m) > min(observed_roi_24m)
            THEN corr(mix, observed_roi_24m) END AS r
    FROM mixes
    GROUP BY ALL
    HAVING n >= 4
), tied AS (
    SELECT *, max(r) OVER (PARTITION BY test_year, city) AS best
    FROM judged
    WHERE NOT is_test
    QUALIFY if(best > -1 + 1e-9, r >= best - 1e-9, is_built_in)
), tuned AS (
    SELECT DISTINCT ON (test_year, city) * FROM tied ORDER BY test_year, city, w_municipal, w_demand
)
SELECT test_year, city, tuned.n AS training_rows, test.n AS test_rows, tuned.w_municipal,
    tuned.w_demand, tuned.w_undervaluation, test.r AS tuned_correlation,
    plain.r AS builtin_correlation
FROM tuned
JOIN judged test USING (test_year, city, w_municipal, w_demand)
JOIN judged plain USING (test_year, city)
WHERE test.is_test AND plain.is_test AND plain.is_built_in
