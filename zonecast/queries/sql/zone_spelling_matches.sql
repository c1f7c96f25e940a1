WITH names AS (
    SELECT city, zone, count(row_id) AS market_rows, count(declaration_id) AS declarations,
        regexp_replace(lower(zone), '[\pZ\t-\r\x{85}-]', '', 'g') AS folded
    FROM (SELECT * FROM market_load UNION ALL BY NAME SELECT * FROM municipal_load)
    WHERE city != 'default'
    GROUP BY city, zone
), compared AS (
    SELECT m.city, m.zone, d.zone AS matched_zone, m.market_rows, d.declarations,
        m.folded AS a, d.folded AS b
    FROM names m
    JOIN names d ON d.city = m.city
        AND regexp_replace(d.folded, '[^0-9]', '', 'g')
            = regexp_replace(m.folded, '[^0-9]', '', 'g')
    WHERE m.declarations = 0 AND d.declarations > 0
)
-- The built-in edit distance counts bytes, so the three kinds of edit are tried at each position.
SELECT city, zone, matched_zone, (a != b)::INT AS edits, market_rows
FROM compared
WHERE EXISTS (
    SELECT 1
    FROM range(length(a) + 1) positions (i), (VALUES (1, 2), (2, 1), (2, 2)) skips (p, q)
    WHERE left(a, i) = left(b, i) AND substr(a, i + p) = substr(b, i + q)
)
QUALIFY row_number() OVER (
    PARTITION BY city, zone ORDER BY edits, declarations DESC, matched_zone
) = 1
