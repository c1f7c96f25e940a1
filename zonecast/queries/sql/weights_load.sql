WITH objects AS (
    SELECT version_id, CASE WHEN json_valid(weights_json) THEN weights_json::JSON END AS document
    FROM weight_files
), entries AS (
    SELECT version_id, unnest(json_keys(document)) AS city, unnest(document -> '$.*') AS entry,
        generate_subscripts(json_keys(document), 1) AS position
    FROM objects
    WHERE json_type(document) = 'OBJECT'
), given AS (
    SELECT version_id, city, entry,
        if(json_exists(entry, 'municipal'), try_cast(entry ->> 'municipal' AS DOUBLE), 0.45) AS m,
        if(json_exists(entry, 'demand'), try_cast(entry ->> 'demand' AS DOUBLE), 0.35) AS d,
        if(json_exists(entry, 'undervaluation'),
            try_cast(entry ->> 'undervaluation' AS DOUBLE), 0.20) AS u
    FROM entries
    QUALIFY position = max(position) OVER (PARTITION BY version_id, city)
)
SELECT version_id, city, m / (m + d + u) AS w_municipal, d / (m + d + u) AS w_demand,
    u / (m + d + u) AS w_undervaluation
FROM given
WHERE json_type(entry) = 'OBJECT' AND m + d + u > 0
