WITH records AS (
    SELECT 'market' AS dataset, row_id AS record_id, MAP {
        'zone': zone, 'listing_density': listing_density, 'price_psf_current': price_psf_current,
        'price_psf_12m_ago': price_psf_12m_ago, 'rental_yield': rental_yield,
        'rental_absorption': rental_absorption, 'search_volume': search_volume
    } AS checked
    FROM market_metrics
    UNION ALL
    SELECT 'municipal', declaration_id,
        MAP {'zone': zone, 'lat': lat, 'lon': lon, 'infra_impact_score': infra_impact_score}
    FROM municipal_declarations
    UNION ALL
    SELECT 'historical', history_id, MAP {
        'zone': zone, 'municipal_lead_raw': municipal_lead_raw, 'listing_density': listing_density,
        'rental_absorption': rental_absorption, 'search_volume': search_volume,
        'pricing_velocity': pricing_velocity, 'undervaluation_raw': undervaluation_raw,
        'observed_roi_24m': observed_roi_24m
    }
    FROM historical_roi
), cells AS (
    SELECT dataset, record_id, unnest(map_keys(checked)) AS name, unnest(map_values(checked))
        AS cell
    FROM records
), judged AS (
    SELECT dataset, record_id, name, count(*) AS copies,
        coalesce(cell, '') IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
            AS is_missing,
        name = 'zone' OR coalesce(
            regexp_full_match(cell, '[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t-\r]*')
            AND isfinite(try_cast(cell AS DOUBLE)),
            false
        ) AS is_readable
    FROM cells
    GROUP BY dataset, record_id, name, cell
)
SELECT dataset, record_id, max(copies) AS copies,
    coalesce(string_agg(name, ', ' ORDER BY name) FILTER (is_missing), '') AS missing_columns,
    coalesce(string_agg(name, ', ' ORDER BY name) FILTER (NOT is_missing AND NOT is_readable), '')
        AS unparsable_columns
FROM judged
GROUP BY dataset, record_id
HAVING bool_or(is_missing OR NOT is_readable)
