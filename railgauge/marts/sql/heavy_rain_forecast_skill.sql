-- uses: weather_silver_backfill, weather_archive_load
WITH truth AS (
    SELECT city_id, hour_utc, is_heavy_rain AS happened, unnest([1, 6, 24]) AS lead_hours
    FROM weather_archive_load
    WHERE precipitation_mm IS NOT NULL
),
verdicts AS (
    SELECT truth.*, f.is_heavy_rain AS foreseen
    FROM truth
    LEFT JOIN weather_silver_backfill f
        ON f.city_id = truth.city_id
        AND f.hour_utc = truth.hour_utc
        AND f.precipitation_mm IS NOT NULL
        AND f.ingested_at <= truth.hour_utc - to_hours(lead_hours)
    QUALIFY row_number() OVER (
        PARTITION BY truth.city_id, truth.hour_utc, lead_hours
        ORDER BY ingested_at DESC, snapshot_id DESC, position DESC
    ) = 1
)
SELECT
    city_id,
    lead_hours,
    count(*) FILTER (happened AND foreseen) AS hits,
    count(*) FILTER (happened AND NOT foreseen) AS misses,
    count(*) FILTER (NOT happened AND foreseen) AS false_alarms,
    count(*) FILTER (NOT happened AND NOT foreseen) AS correct_negatives,
    count(*) FILTER (foreseen IS NULL) AS unforecast,
    hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM verdicts
GROUP BY city_id, lead_hours
