-- uses: distinct_snapshots, status_silver_backfill
WITH readings AS (
    SELECT s.city_id, line_id, s.ingested_at, snapshot_id, landed_at, min(severity) AS severity
    FROM status_silver_backfill s
    JOIN distinct_snapshots USING (snapshot_id)
    WHERE feed = 'line_status' AND s.ingested_at IS NOT NULL
    GROUP BY ALL
),
accepted AS (
    SELECT *
    FROM readings
    QUALIFY coalesce(ingested_at > max(ingested_at) OVER (
        PARTITION BY city_id, line_id ORDER BY landed_at, snapshot_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT
    city_id,
    line_id,
    ingested_at,
    snapshot_id,
    CASE WHEN severity < 10 THEN 'disrupted' ELSE 'recovered' END AS alert,
    severity,
    lag(severity) OVER (PARTITION BY city_id, line_id ORDER BY ingested_at) AS previous_severity
FROM accepted
QUALIFY (severity < 10) <> coalesce(previous_severity < 10, false)
