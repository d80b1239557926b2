-- Each bronze file with what its key and its body say.
WITH files AS (
    SELECT
        * REPLACE (timezone('UTC', landed_at) AS landed_at),
        regexp_extract(
            object_key,
            '^(transit/line_status|transit/disruptions|weather/forecast)'
                || '/year=(\d{4})/month=(\d\d)/day=(\d\d)/([^/]+)/[^/]+\.json$',
            ['prefix', 'y', 'm', 'd', 'folder']
        ) AS parts,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END
            AS envelope
    FROM bronze_files
)
SELECT
    * EXCLUDE (parts),
    parts.prefix AS prefix,
    try_cast(concat_ws('-', parts.y, parts.m, parts.d) AS date) AS partition_date,
    CASE
        WHEN regexp_full_match(parts.folder, 'hour=([01]\d|2[0-3])')
        THEN partition_date + to_hours(parts.folder[6:]::int)
    END AS hour_utc,
    json_extract_string(envelope, '$.ingested_at') AS ingested_at_text,
    CASE
        WHEN regexp_full_match(
            ingested_at_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        )
        THEN timezone('UTC', try_cast(ingested_at_text AS timestamptz))
    END AS ingested_at,
    json_extract(envelope, '$.records') AS records
FROM files
