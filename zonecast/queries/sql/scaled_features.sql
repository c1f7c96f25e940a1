-- The features with their three components: municipal lead, demand and undervaluation.
SELECT *,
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
        / nullif(max(pricing_velocity) OVER scope - min(pricing_velocity) OVER scope, 0), 0) AS d,
    coalesce((undervaluation_raw - min(undervaluation_raw) OVER scope)
        / nullif(max(undervaluation_raw) OVER scope - min(undervaluation_raw) OVER scope, 0), 0)
            AS u
FROM zone_features
WINDOW scope AS ()
