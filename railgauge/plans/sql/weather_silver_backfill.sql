-- uses: forecast_entries
SELECT
    snapshot_id, city_id, position, observation_time,
    date_trunc('hour', observed_at) AS hour_utc,
    temperature_c, precipitation_mm, wind_speed_kmh, visibility_m, weather_code, cloud_cover_pct,
    ingested_at,
    hour(observation_time)::int AS hour_of_day,
    dayofweek(observation_time)::int + 1 AS day_of_week,
    hour_of_day IN (7, 8, 9, 17, 18, 19) AS is_peak_hour,
    is_heavy_rain,
    partition_date
FROM forecast_entries
WHERE observed_at <= TIMESTAMP '2025-01-01 00:00:00'
