-- uses: status_silver_backfill
WITH latest AS (
    SELECT *, date_trunc('hour', ingested_at) AS hour_utc
    FROM status_silver_backfill
    WHERE ingested_at IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY city_id, line_id, hour_utc ORDER BY ingested_at DESC, snapshot_id DESC
    ) = 1
)
SELECT
    city_id, line_id, hour_utc, snapshot_id, ingested_at,
    min(mode_name) AS mode_name,
    min(severity) AS severity,
    min(severity) < 10 AS is_disrupted
FROM latest
GROUP BY ALL
