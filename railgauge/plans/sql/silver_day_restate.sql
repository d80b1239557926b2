-- uses: snapshot_deliveries, distinct_snapshots, status_silver_backfill
WITH copies AS (
    SELECT snapshot_id, count(*) AS copies
    FROM snapshot_deliveries
    WHERE feed = 'line_status'
    GROUP BY ALL
),
sizes AS (
    SELECT
        snapshot_id,
        count(*) // any_value(copies) AS total,
        count(*) FILTER (is_disrupted) // any_value(copies) AS disrupted
    FROM status_silver_backfill
    JOIN copies USING (snapshot_id)
    GROUP BY ALL
),
versions AS (
    SELECT
        *,
        landed_at > TIMESTAMP '2024-03-31 00:00:00' AS is_late,
        row_number() OVER (
            PARTITION BY city_id, folder_hour, ingested_at_text
            ORDER BY landed_at DESC, snapshot_id DESC
        ) = 1 AS in_final_store,
        row_number() OVER (
            PARTITION BY city_id, folder_hour, ingested_at_text, is_late
            ORDER BY landed_at DESC, snapshot_id DESC
        ) = 1 AND NOT is_late AS in_first_store
    FROM distinct_snapshots
    WHERE feed = 'line_status'
)
SELECT
    partition_date,
    bool_or(is_late) AS restated,
    coalesce(sum(total) FILTER (in_first_store), 0)::bigint AS rows_before,
    coalesce(sum(total) FILTER (in_final_store), 0)::bigint AS rows_after,
    coalesce(sum(disrupted) FILTER (in_final_store), 0)::bigint AS disrupted_after
FROM versions
LEFT JOIN sizes USING (snapshot_id)
GROUP BY ALL
