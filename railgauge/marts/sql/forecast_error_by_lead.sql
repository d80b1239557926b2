-- uses: weather_silver_backfill, weather_archive_load
WITH errors AS (
    SELECT
        date_diff('hour', date_trunc('hour', ingested_at), hour_utc)::int AS lead_hours,
        f.temperature_c - a.temperature_c AS temperature_c,
        f.precipitation_mm - a.precipitation_mm AS precipitation_mm,
        f.wind_speed_kmh - a.wind_speed_kmh AS wind_speed_kmh
    FROM (SELECT DISTINCT * FROM weather_silver_backfill) f
    JOIN weather_archive_load a USING (city_id, hour_utc)
)
SELECT
    measure,
    lead_hours,
    count(*) AS pairs,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM (
    UNPIVOT errors ON temperature_c, precipitation_mm, wind_speed_kmh INTO NAME measure VALUE miss
)
WHERE lead_hours >= 0
GROUP BY ALL
