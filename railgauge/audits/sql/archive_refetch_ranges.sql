-- uses: snapshot_deliveries, weather_archive_load
WITH needed AS (
    SELECT DISTINCT
        city_id, hour_utc, timezone('Europe/London', timezone('UTC', hour_utc)) AS local_hour
    FROM snapshot_deliveries
    WHERE feed = 'line_status'
),
measured AS (
    SELECT city_id, timezone('Europe/London', timezone('UTC', hour_utc)) AS local_hour
    FROM weather_archive_load
    WHERE temperature_c + precipitation_mm + wind_speed_kmh IS NOT NULL
),
days AS (
    SELECT city_id, local_hour::date AS day, count(*) AS missing_hours
    FROM needed
    ANTI JOIN measured USING (city_id, local_hour)
    GROUP BY ALL
),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY city_id ORDER BY day))::int AS run FROM days
),
requests AS (
    SELECT *, (day - min(day) OVER (PARTITION BY city_id, run)) // 31 AS request FROM runs
)
SELECT
    city_id,
    min(day) AS start_date,
    max(day) AS end_date,
    sum(missing_hours)::bigint AS missing_hours
FROM requests
GROUP BY city_id, run, request
