-- uses: distinct_snapshots
WITH spine AS (
    SELECT
        city_id,
        unnest(generate_series(min(hour_utc), max(hour_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM distinct_snapshots
    GROUP BY city_id
),
feeds AS (
    SELECT city_id, hour_utc, feed, count(*) AS snapshots, min(landed_at) AS first_at
    FROM distinct_snapshots
    GROUP BY ALL
)
SELECT
    city_id,
    hour_utc,
    coalesce(max(snapshots) FILTER (feed = 'line_status'), 0) AS status_count,
    coalesce(max(snapshots) FILTER (feed = 'disruptions'), 0) AS disruption_count,
    coalesce(max(snapshots) FILTER (feed = 'forecast'), 0) AS weather_count,
    CASE WHEN count(feed) = 3 THEN max(first_at) END AS complete_at,
    CASE
        WHEN complete_at IS NULL THEN 'missing'
        WHEN complete_at <= hour_utc + INTERVAL 1 HOUR THEN 'ready'
        ELSE 'late'
    END AS state
FROM spine
LEFT JOIN feeds USING (city_id, hour_utc)
GROUP BY city_id, hour_utc
