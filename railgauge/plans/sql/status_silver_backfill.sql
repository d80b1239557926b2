-- uses: distinct_snapshots
WITH lines AS (SELECT snapshot_id, unnest(records) AS line FROM status_snapshots),
statuses AS (SELECT *, unnest(line.lineStatuses) AS status FROM lines)
SELECT
    snapshot_id,
    city_id,
    line.id AS line_id,
    line.name AS line_name,
    line.modeName AS mode_name,
    status.id AS status_id,
    try_cast(status.statusSeverity AS int) AS severity,
    status.statusSeverityDescription AS severity_description,
    status.reason AS reason,
    ingested_at,
    severity < 10 AS is_disrupted,
    partition_date
FROM statuses
JOIN distinct_snapshots USING (snapshot_id)
WHERE feed = 'line_status'
    AND line_id IS NOT NULL
    AND severity IS NOT NULL
    AND regexp_full_match(status.statusSeverity, ' *[+-]?\d+ *')
