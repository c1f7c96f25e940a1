WITH objects AS (
    SELECT workspace_id, CASE WHEN json_valid(config_json) THEN config_json::JSON END AS config
    FROM source_configs
), lists AS (
    SELECT *, json_extract(config -> (source_kind || '_urls'), '$[*]') AS elements
    FROM objects,
        unnest(['municipal', 'municipal_pdf', 'listing', 'portal_a', 'portal_b']) kinds
            (source_kind)
    WHERE json_type(config) = 'OBJECT'
), entries AS (
    SELECT *, generate_subscripts(elements, 1)::INT AS list_no, unnest(elements) AS element
    FROM lists
)
SELECT workspace_id, source_kind, list_no, element ->> '$' AS url,
    if(json_type(config, 'default_city') = 'VARCHAR', config ->> 'default_city', 'default')
        AS default_city
FROM entries
WHERE json_type(element) = 'VARCHAR'
