-- uses: landed_envelopes
SELECT
    city_id,
    object_key,
    response_id,
    ingested_at,
    'transit_api' AS source,
    feed AS data_type,
    json_array_length(records)::bigint AS record_count
FROM landed_envelopes
WHERE feed <> 'forecast'
