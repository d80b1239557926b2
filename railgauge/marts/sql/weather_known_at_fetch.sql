-- uses: forecast_entries
SELECT DISTINCT
    snapshot_id, position, city_id, observation_time, ingested_at, temperature_c, precipitation_mm,
    wind_speed_kmh, visibility_m, weather_code, cloud_cover_pct, humidity_pct, is_heavy_rain
FROM forecast_entries
WHERE observed_at <= ingested_at AND observed_at <= TIMESTAMP '2025-01-01 00:00:00'
