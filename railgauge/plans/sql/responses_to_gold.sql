-- uses: judged_responses, json_documents, document_statuses, document_weather
WITH statuses AS (
    SELECT city_id, line_id, hour_utc, min(severity) AS severity
    FROM (
        SELECT *, date_trunc('hour', ingested_at) AS hour_utc
        FROM document_statuses
        WHERE origin = 'responses'
        QUALIFY rank() OVER (PARTITION BY city_id, line_id, hour_utc ORDER BY ingested_at DESC) = 1
    )
    GROUP BY ALL
),
notices AS (
    SELECT city_id, ingested_at, unnest(json_extract(records, '$[*]')) AS notice
    FROM json_documents
    WHERE origin = 'responses' AND feed = 'disruptions'
),
covered AS (
    SELECT
        city_id,
        line ->> '$' AS line_id,
        date_trunc('hour', ingested_at) AS hour_utc,
        list_sort(list(DISTINCT notice ->> 'id')) AS ids
    FROM (SELECT *, unnest(json_extract(notice, '$.affectedLines[*]')) AS line FROM notices)
    WHERE json_type(notice, '$.id') = 'VARCHAR' AND json_type(line) = 'VARCHAR'
    GROUP BY ALL
),
weather AS (
    SELECT
        *,
        date_trunc('hour', observed_at) AS hour_utc,
        coalesce(precipitation_mm > 5, false) AS is_heavy_rain
    FROM document_weather
    WHERE origin = 'responses' AND observed_at <= TIMESTAMP '2024-04-21 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY city_id, hour_utc ORDER BY ingested_at DESC, position DESC
    ) = 1
),
arrivals AS (
    SELECT
        city_id,
        date_trunc('hour', scheduled_at) AS hour_utc,
        count(DISTINCT feed) AS feeds,
        count(DISTINCT feed) FILTER (
            timezone('UTC', fetched_at) <= date_trunc('hour', scheduled_at) + INTERVAL 1 HOUR
        ) AS punctual_feeds
    FROM judged_responses
    WHERE is_good AND feed IN ('line_status', 'disruptions', 'forecast')
    GROUP BY ALL
)
SELECT
    city_id, line_id, hour_utc, severity,
    severity < 10 AS is_disrupted,
    coalesce(ids, []) AS notice_ids,
    CASE
        WHEN is_disrupted AND ids IS NOT NULL THEN 'both'
        WHEN is_disrupted THEN 'status_only'
        WHEN ids IS NOT NULL THEN 'notice_only'
        ELSE 'neither'
    END AS agreement,
    temperature_c, precipitation_mm, wind_speed_kmh, visibility_m, weather_code, cloud_cover_pct,
    is_heavy_rain,
    CASE WHEN punctual_feeds = 3 THEN 'ready' WHEN feeds = 3 THEN 'late' ELSE 'missing' END
        AS feed_state
FROM statuses
FULL JOIN covered USING (city_id, line_id, hour_utc)
LEFT JOIN weather USING (city_id, hour_utc)
LEFT JOIN arrivals USING (city_id, hour_utc)
