-- uses: status_silver_backfill, weather_silver_backfill
SELECT
    s.city_id,
    line_id,
    date_trunc('hour', s.ingested_at) AS hour_utc,
    min(severity) AS worst_severity,
    max(precipitation_mm) AS max_precipitation_mm,
    max(w.hour_utc) AS last_rain_hour
FROM status_silver_backfill s
JOIN weather_silver_backfill w
    ON w.city_id = s.city_id
    AND date_trunc('hour', s.ingested_at) BETWEEN w.hour_utc AND w.hour_utc + INTERVAL 2 HOURS
WHERE severity < 10 AND precipitation_mm > 5 AND w.hour_utc = date_trunc('hour', w.ingested_at)
GROUP BY ALL
