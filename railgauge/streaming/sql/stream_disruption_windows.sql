-- uses: snapshot_deliveries, status_silver_backfill
WITH in_time AS (
    SELECT snapshot_id, count(*) AS copies
    FROM snapshot_deliveries
    WHERE feed = 'line_status' AND landed_at <= ingested_at + INTERVAL 1 HOUR
    GROUP BY ALL
),
snapshots AS (
    SELECT
        city_id,
        date_trunc('hour', ingested_at) - to_hours(unnest([0, 1, 2])) AS window_start,
        count(*) // copies AS statuses,
        count(*) FILTER (is_disrupted) // copies AS disrupted,
        min(severity) AS worst
    FROM status_silver_backfill
    JOIN in_time USING (snapshot_id)
    GROUP BY snapshot_id, city_id, ingested_at, copies
)
SELECT
    city_id,
    window_start,
    window_start + INTERVAL 3 HOURS AS window_end,
    sum(statuses)::bigint AS statuses,
    sum(disrupted)::bigint AS disrupted_statuses,
    min(worst) AS worst_severity
FROM snapshots
GROUP BY ALL
