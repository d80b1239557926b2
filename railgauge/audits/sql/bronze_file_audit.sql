-- uses: parsed_files
WITH files AS (
    SELECT
        *,
        CASE WHEN hour_utc IS NOT NULL THEN prefix END
            || strftime(ingested_at, '/year=%Y/month=%m/day=%d/hour=%H/%Y%m%d_%H%M%S.json')
            AS expected_key
    FROM parsed_files
)
SELECT
    file_id,
    city_id,
    object_key,
    CASE
        WHEN hour_utc IS NULL THEN 'stray_key'
        WHEN envelope IS NULL THEN 'corrupt'
        WHEN ingested_at IS NULL THEN 'bad_time'
        WHEN object_key <> expected_key THEN 'misfiled'
        ELSE 'ok'
    END AS verdict,
    expected_key,
    strlen(body) AS body_bytes
FROM files
