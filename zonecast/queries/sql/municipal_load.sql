WITH cells AS (
    SELECT declaration_id, scraped_at,
        CASE WHEN COLUMNS('^(city|zone|declaration_type|source_url)$')
                NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
            THEN COLUMNS('^(city|zone|declaration_type|source_url)$') END AS '\1',
        try_cast(regexp_extract(
            COLUMNS('^(lat|lon|infra_impact_score)$'),
            '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
        ) AS DOUBLE) AS '\1',
        string_split_regex(announced_date, '[/-]') AS part,
        CASE
            WHEN announced_date SIMILAR TO '\d{4}-\d{2}-\d{2}' THEN announced_date
            WHEN announced_date SIMILAR TO '\d\d?(/\d\d?/|-\d\d?-)(\d{2}|\d{4})'
                THEN lpad(part[3], 4, '20') || '-' || part[2] || '-' || part[1]
        END AS year_first
    FROM municipal_declarations
)
SELECT declaration_id, scraped_at, coalesce(city, 'default') AS city, zone, lat, lon,
    declaration_type,
    CASE WHEN year_first NOT LIKE '0000%' THEN try_cast(year_first AS DATE) END AS announced_date,
    infra_impact_score, source_url
FROM cells
WHERE zone IS NOT NULL
    AND isfinite(lat) AND isfinite(lon) AND isfinite(infra_impact_score)
