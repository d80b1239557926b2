-- uses: parsed_files, document_statuses, document_weather
WITH hours AS (
    SELECT
        city_id,
        partition_date,
        hour_utc + INTERVAL 1 HOUR AS deadline,
        count(DISTINCT prefix) FILTER (landed_at <= hour_utc + INTERVAL 1 HOUR) = 3 AS is_ready
    FROM parsed_files
    WHERE hour_utc IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT
        city_id,
        partition_date,
        count(*) FILTER (is_ready)::int AS ready_hours,
        max(deadline) FILTER (is_ready) AS last_run_at
    FROM hours
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT count(*)
        FROM document_statuses s
        WHERE s.city_id = days.city_id AND s.partition_date = days.partition_date
            AND s.folder_hour IS NOT NULL AND s.landed_at <= last_run_at
    ) AS status_rows,
    (
        SELECT count(*)
        FROM document_weather w
        WHERE w.city_id = days.city_id AND w.partition_date = days.partition_date
            AND w.folder_hour IS NOT NULL AND w.landed_at <= last_run_at
            AND w.observed_at <= last_run_at
    ) AS weather_rows
FROM days
