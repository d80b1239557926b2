-- uses: parsed_files
WITH snapshots AS (
    SELECT
        *,
        split_part(prefix, '/', 2) AS feed,
        CASE WHEN feed = 'forecast' THEN records -> '$.hourly.time' ELSE records END AS listed,
        ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers
    FROM parsed_files
    WHERE hour_utc IS NOT NULL AND envelope IS NOT NULL
)
SELECT
    feed,
    file_id AS snapshot_id,
    city_id,
    hour_utc AS folder_hour,
    landed_at,
    CASE WHEN json_type(envelope, '$.ingested_at') = 'VARCHAR' THEN ingested_at_text END
        AS ingested_at,
    CASE WHEN json_type(envelope, '$.source') = 'VARCHAR' THEN envelope ->> 'source' END AS source,
    CASE
        WHEN feed != 'forecast' AND json_type(envelope, '$.data_type') = 'VARCHAR'
        THEN envelope ->> 'data_type'
    END AS data_type,
    CASE
        WHEN feed != 'forecast' AND json_type(envelope, '$.record_count') IN numbers
            AND try_cast(envelope ->> 'record_count' AS double) % 1 = 0
        THEN try_cast(envelope ->> 'record_count' AS bigint)
    END AS record_count,
    CASE WHEN json_type(listed) = 'ARRAY' THEN json_array_length(listed)::bigint END AS entries,
    coalesce(len(CASE feed
        WHEN 'line_status' THEN [
            kind FOR kind IN json_type(records, '$[*].lineStatuses[*].statusSeverity')
            IF kind IN numbers OR kind = 'VARCHAR'
        ]
        WHEN 'disruptions' THEN [kind FOR kind IN json_type(records, '$[*]') IF kind != 'NULL']
        ELSE [
            kind FOR kind IN list_concat(
                json_type(records, '$.hourly.temperature_2m[*]'),
                json_type(records, '$.hourly.precipitation[*]'),
                json_type(records, '$.hourly.wind_speed_10m[*]'),
                json_type(records, '$.hourly.visibility[*]'),
                json_type(records, '$.hourly.cloud_cover[*]'),
                json_type(records, '$.hourly.relative_humidity_2m[*]'),
                [
                    json_type(code) FOR code IN json_extract(records, '$.hourly.weather_code[*]')
                    IF try_cast(code AS double) % 1 = 0
                ]
            )
            IF kind IN numbers
        ]
    END), 0) AS filled_values
FROM snapshots
