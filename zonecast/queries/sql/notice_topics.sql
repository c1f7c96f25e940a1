WITH keywords (word, precedence, label, impact) AS (
    VALUES
        ('metro', 1, 'Metro', 95), ('road', 2, 'Road', 90), ('sewage', 3, 'Sewage', 84),
        ('drainage', 4, 'Drainage', 78), ('policy', 5, 'Policy', 85),
        ('zoning', 6, 'Land Use Change', 88), ('tender', 7, 'Tender', 92),
        ('notification', 8, 'Notification', 76), ('notice', 9, 'Notice', 76),
        ('land use', NULL, NULL, 89), ('sewer', NULL, NULL, 84), ('water', NULL, NULL, 80),
        ('drain', NULL, NULL, 78), ('ward', NULL, NULL, 70)
)
SELECT url, fetched_at,
    coalesce(arg_min(label, precedence), 'Municipal Declaration') AS declaration_type,
    coalesce(max(impact), 60)::DOUBLE AS infra_impact_score
FROM notice_texts
LEFT JOIN keywords ON contains(lower(full_text), word)
GROUP BY url, fetched_at
