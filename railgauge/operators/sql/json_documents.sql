-- The envelopes that exist as JSON: those in the stored files and those that landing would write.
-- uses: parsed_files, landed_envelopes
SELECT
    'files' AS origin,
    split_part(prefix, '/', 2) AS feed,
    city_id,
    partition_date,
    hour_utc AS folder_hour,
    landed_at,
    ingested_at,
    records
FROM parsed_files
WHERE partition_date IS NOT NULL
UNION ALL BY NAME
SELECT
    'responses' AS origin, feed, city_id, partition_date, records,
    timezone('UTC', ingested_at::timestamptz) AS ingested_at
FROM landed_envelopes
