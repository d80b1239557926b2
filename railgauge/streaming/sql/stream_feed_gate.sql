-- uses: snapshot_deliveries
SELECT
    city_id,
    hour_utc,
    min(landed_at) FILTER (feed = 'line_status') AS status_at,
    min(landed_at) FILTER (feed = 'disruptions') AS disruptions_at,
    min(landed_at) FILTER (feed = 'forecast') AS weather_at,
    greatest(status_at, disruptions_at, weather_at) AS ready_at
FROM snapshot_deliveries
WHERE landed_at <= hour_utc + INTERVAL 1 HOUR
GROUP BY city_id, hour_utc
HAVING count(DISTINCT feed) = 3
