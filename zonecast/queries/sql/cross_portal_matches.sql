SELECT a.row_id AS a_row_id, b.row_id AS b_row_id, city, zone,
    a.price_current AS a_price, b.price_current AS b_price
FROM listing_sightings a
JOIN listing_sightings b USING (city, zone, area_sqft, month)
WHERE a.portal = 'A' AND b.portal = 'B' AND 100 * abs(a_price - b_price) <= 3 * a_price
QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY abs(a_price - b_price), b.row_id) = 1
