-- uses: line_hour_status, weather_silver_backfill
WITH known AS (
    SELECT *
    FROM weather_silver_backfill
    WHERE ingested_at < hour_utc
    QUALIFY row_number() OVER (
        PARTITION BY city_id, hour_utc ORDER BY ingested_at DESC, snapshot_id DESC, position DESC
    ) = 1
)
SELECT
    city_id, line_id, hour_utc, is_disrupted,
    known.snapshot_id AS forecast_snapshot_id,
    known.ingested_at AS forecast_at,
    temperature_c, precipitation_mm, wind_speed_kmh, visibility_m, weather_code, cloud_cover_pct
FROM line_hour_status
LEFT JOIN known USING (city_id, hour_utc)
