-- uses: parsed_files
WITH RECURSIVE nodes AS (
    SELECT
        regexp_extract(
            object_key, '^(transit/line_status|transit/disruptions|weather/forecast)/', 1
        ) AS feed_prefix,
        file_id,
        landed_at,
        '' AS path,
        envelope::json AS node
    FROM parsed_files
    WHERE envelope IS NOT NULL AND feed_prefix <> ''
    UNION ALL
    SELECT
        feed_prefix,
        file_id,
        landed_at,
        path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT
    feed_prefix AS prefix,
    path[2:] AS path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(json_type(node), 'NULL'))
    END AS json_type,
    count(DISTINCT file_id) AS files,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM nodes
WHERE nodes.path <> ''
GROUP BY ALL
