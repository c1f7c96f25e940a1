SELECT row_id, m.city, m.zone, coalesce(z.grain, c.grain) AS match_level,
    coalesce(z.lat, c.lat) AS lat, coalesce(z.lon, c.lon) AS lon,
    coalesce(z.municipal_lead_raw, c.municipal_lead_raw) AS municipal_lead_raw,
    listing_density, rental_absorption, search_volume,
    coalesce((price_psf_current - price_psf_12m_ago) / nullif(price_psf_12m_ago, 0), 0)
        AS pricing_velocity,
    coalesce(rental_yield / nullif(price_psf_current, 0), 0) AS undervaluation_raw
FROM market_load m
JOIN municipal_lead_means c ON c.grain = 'city' AND c.city = m.city
LEFT JOIN municipal_lead_means z ON z.grain = 'zone' AND z.city = m.city AND z.zone = m.zone
