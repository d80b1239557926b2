WITH envelopes AS (
    SELECT 'line_status' AS feed, snapshot_id, city_id, record_count, len(records) AS actual_count
    FROM status_snapshots
    UNION ALL
    SELECT 'disruptions', snapshot_id, city_id, record_count, len(records)
    FROM disruption_snapshots
)
SELECT
    feed,
    snapshot_id,
    city_id,
    count(*) AS deliveries,
    record_count AS declared_count,
    actual_count,
    CASE
        WHEN actual_count IS NULL THEN 'no_records'
        WHEN record_count IS NULL THEN 'no_count'
        WHEN record_count <> actual_count THEN 'mismatch'
        WHEN record_count = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict
FROM envelopes
GROUP BY ALL
