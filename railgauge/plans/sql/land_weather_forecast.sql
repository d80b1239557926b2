-- uses: landed_envelopes
SELECT
    city_id,
    object_key,
    response_id,
    ingested_at,
    'weather_api' AS source,
    CASE
        WHEN json_type(records, '$.hourly.time') = 'ARRAY'
        THEN json_array_length(records, '$.hourly.time')::int
    END AS forecast_hours
FROM landed_envelopes
WHERE feed = 'forecast'
