-- uses: feed_readiness
WITH missing AS (
    SELECT city_id, hour_utc, 'line_status' AS feed FROM feed_readiness WHERE status_count = 0
    UNION ALL
    SELECT city_id, hour_utc, 'disruptions' FROM feed_readiness WHERE disruption_count = 0
    UNION ALL
    SELECT city_id, hour_utc, 'forecast' FROM feed_readiness WHERE weather_count = 0
),
runs AS (
    SELECT
        *,
        hour_utc - to_hours(row_number() OVER (PARTITION BY city_id, feed ORDER BY hour_utc)) AS run
    FROM missing
)
SELECT
    city_id,
    feed,
    min(hour_utc) AS first_missing,
    max(hour_utc) AS last_missing,
    count(*) AS missing_hours
FROM runs
GROUP BY city_id, feed, run
