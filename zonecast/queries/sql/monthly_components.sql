-- Each market row's components and weights, from what was known by the end of its month.
WITH market AS (
    SELECT *, date_trunc('month', scraped_at)::DATE AS month_start FROM market_load
), months AS (
    SELECT month_start, arg_max(version_id, (saved_at, version_id)) AS version_id
    FROM (SELECT DISTINCT month_start FROM market)
    LEFT JOIN weight_files ON saved_at < month_start + INTERVAL 1 MONTH
    GROUP BY month_start
), leads AS (
    SELECT month_start, city, zone, avg(infra_impact_score) AS lead
    FROM months
    JOIN municipal_load ON scraped_at < month_start + INTERVAL 1 MONTH
    GROUP BY GROUPING SETS ((month_start, city, zone), (month_start, city))
), features AS (
    SELECT month_start, city, market.zone, coalesce(z.lead, c.lead) AS municipal_lead_raw,
        listing_density, rental_absorption, search_volume,
        coalesce((price_psf_current - price_psf_12m_ago) / nullif(price_psf_12m_ago, 0), 0)
            AS pricing_velocity,
        coalesce(rental_yield / nullif(price_psf_current, 0), 0) AS undervaluation_raw
    FROM market
    LEFT JOIN leads z USING (month_start, city, zone)
    JOIN leads c USING (month_start, city)
    WHERE c.zone IS NULL
), scaled AS (
    SELECT month_start, city, zone,
        coalesce((municipal_lead_raw - min(municipal_lead_raw) OVER scope)
            / nullif(max(municipal_lead_raw) OVER scope - min(municipal_lead_raw) OVER scope, 0), 0)
                AS m,
        0.30 * coalesce((listing_density - min(listing_density) OVER scope)
            / nullif(max(listing_density) OVER scope - min(listing_density) OVER scope, 0), 0)
        + 0.30 * coalesce((rental_absorption - min(rental_absorption) OVER scope)
            / nullif(max(rental_absorption) OVER scope - min(rental_absorption) OVER scope, 0), 0)
        + 0.25 * coalesce((search_volume - min(search_volume) OVER scope)
            / nullif(max(search_volume) OVER scope - min(search_volume) OVER scope, 0), 0)
        + 0.15 * coalesce((pricing_velocity - min(pricing_velocity) OVER scope)
            / nullif(max(pricing_velocity) OVER scope - min(pricing_velocity) OVER scope, 0), 0)
                AS d,
        coalesce((undervaluation_raw - min(undervaluation_raw) OVER scope)
            / nullif(max(undervaluation_raw) OVER scope - min(undervaluation_raw) OVER scope, 0), 0)
                AS u
    FROM features
    WINDOW scope AS (PARTITION BY month_start)
)
SELECT scaled.*,
    coalesce(own.w_municipal, fallback.w_municipal, 0.45) AS w_municipal,
    coalesce(own.w_demand, fallback.w_demand, 0.35) AS w_demand,
    coalesce(own.w_undervaluation, fallback.w_undervaluation, 0.20) AS w_undervaluation
FROM scaled
JOIN months USING (month_start)
LEFT JOIN weights_load own ON own.version_id = months.version_id AND own.city = scaled.city
LEFT JOIN weights_load fallback
    ON fallback.version_id = months.version_id AND fallback.city = 'default'
