-- uses: status_silver_backfill
WITH latest AS (
    SELECT *, min(ingested_at) OVER (PARTITION BY city_id, line_id) AS first_seen
    FROM status_silver_backfill
    WHERE ingested_at IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY city_id, line_id ORDER BY ingested_at DESC, snapshot_id DESC
    ) = 1
)
SELECT
    city_id,
    line_id,
    first_seen,
    ingested_at AS last_seen,
    snapshot_id,
    min(severity) AS severity,
    min(severity) < 10 AS is_disrupted,
    list_sort(list_distinct(list(reason))) AS reasons
FROM latest
GROUP BY ALL
