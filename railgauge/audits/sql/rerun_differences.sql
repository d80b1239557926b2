-- uses: distinct_snapshots, status_silver_backfill
WITH reruns AS (
    SELECT
        city_id,
        ingested_at,
        count(*) AS versions,
        first(snapshot_id ORDER BY landed_at, snapshot_id) AS first_snapshot_id,
        last(snapshot_id ORDER BY landed_at, snapshot_id) AS final_snapshot_id
    FROM distinct_snapshots
    WHERE feed = 'line_status' AND ingested_at IS NOT NULL
    GROUP BY ALL
    HAVING versions > 1
),
lines AS (
    SELECT
        first_snapshot_id,
        line_id,
        min(severity) FILTER (snapshot_id = first_snapshot_id) AS before,
        min(severity) FILTER (snapshot_id = final_snapshot_id) AS after
    FROM reruns
    JOIN status_silver_backfill USING (city_id, ingested_at)
    GROUP BY ALL
)
SELECT
    reruns.*,
    count(*) FILTER (before IS NULL AND after IS NOT NULL) AS lines_added,
    count(*) FILTER (before IS NOT NULL AND after IS NULL) AS lines_removed,
    count(*) FILTER (before <> after) AS severity_changes,
    count(*) FILTER ((before < 10) <> (after < 10)) AS disruption_flips
FROM reruns
LEFT JOIN lines USING (first_snapshot_id)
GROUP BY ALL
