-- uses: line_hour_status, weather_hour_latest
SELECT
    city_id, line_id, hour_utc, mode_name, severity, is_disrupted,
    hour(timezone('Europe/London', timezone('UTC', hour_utc)))::int AS hour_of_day,
    dayofweek(timezone('Europe/London', timezone('UTC', hour_utc)))::int + 1 AS day_of_week,
    hour_of_day IN (7, 8, 9, 17, 18, 19) AS is_peak_hour,
    weather.snapshot_id IS NOT NULL AS has_weather,
    temperature_c, precipitation_mm, wind_speed_kmh, visibility_m, weather_code, cloud_cover_pct,
    is_heavy_rain
FROM line_hour_status
LEFT JOIN weather_hour_latest weather USING (city_id, hour_utc)
