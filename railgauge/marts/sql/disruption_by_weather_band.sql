-- uses: status_weather_hourly
WITH readings AS (
    UNPIVOT status_weather_hourly
    ON temperature_c, precipitation_mm, wind_speed_kmh, visibility_m, cloud_cover_pct
    INTO NAME measure VALUE reading
),
banded AS (
    SELECT
        *,
        1 + 10 * (rank() OVER (PARTITION BY measure ORDER BY reading) - 1)
            // count(*) OVER (PARTITION BY measure) AS band
    FROM readings
)
SELECT
    measure,
    band::int AS band,
    min(reading) AS min_value,
    max(reading) AS max_value,
    count(*) AS line_hours,
    count(*) FILTER (is_disrupted) AS disrupted_hours,
    avg(is_disrupted::int) AS disruption_rate
FROM banded
GROUP BY ALL
