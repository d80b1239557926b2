-- uses: document_weather
SELECT
    city_id, observation_time, temperature_c, precipitation_mm, wind_speed_kmh, visibility_m,
    weather_code, cloud_cover_pct, ingested_at,
    hour(observation_time)::int AS hour_of_day,
    dayofweek(observation_time)::int + 1 AS day_of_week,
    hour_of_day IN (7, 8, 9, 17, 18, 19) AS is_peak_hour,
    coalesce(precipitation_mm > 5, false) AS is_heavy_rain,
    partition_date
FROM document_weather
WHERE origin = 'files' AND observed_at <= TIMESTAMP '2024-04-17 12:00:00'
