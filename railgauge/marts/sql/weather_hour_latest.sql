-- uses: weather_silver_backfill
SELECT
    city_id, hour_utc, snapshot_id, ingested_at, temperature_c, precipitation_mm, wind_speed_kmh,
    visibility_m, weather_code, cloud_cover_pct, is_heavy_rain,
    hour_utc > ingested_at AS is_forecast
FROM weather_silver_backfill
WHERE ingested_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_id, hour_utc ORDER BY ingested_at DESC, snapshot_id DESC, position DESC
) = 1
