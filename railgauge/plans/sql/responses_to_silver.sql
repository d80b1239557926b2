-- uses: landed_envelopes, document_statuses, document_weather
WITH landed AS (
    SELECT city_id, partition_date, count(*) AS envelopes FROM landed_envelopes GROUP BY ALL
),
statuses AS (
    SELECT city_id, partition_date, count(*) AS total, count(*) FILTER (severity < 10) AS flagged
    FROM document_statuses
    WHERE origin = 'responses'
    GROUP BY ALL
),
weather AS (
    SELECT
        city_id, partition_date, count(*) AS total,
        count(*) FILTER (precipitation_mm > 5) AS flagged
    FROM document_weather
    WHERE origin = 'responses' AND observed_at <= TIMESTAMP '2024-04-21 00:00:00'
    GROUP BY ALL
)
SELECT
    city_id,
    partition_date,
    envelopes,
    coalesce(statuses.total, 0) AS status_rows,
    coalesce(statuses.flagged, 0) AS disrupted_rows,
    coalesce(weather.total, 0) AS weather_rows,
    coalesce(weather.flagged, 0) AS heavy_rain_rows
FROM landed
LEFT JOIN statuses USING (city_id, partition_date)
LEFT JOIN weather USING (city_id, partition_date)
