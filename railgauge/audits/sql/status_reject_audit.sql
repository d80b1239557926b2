WITH snapshots AS (
    SELECT city_id, timezone('UTC', folder_hour)::date AS partition_date, records
    FROM status_snapshots
),
lines AS (SELECT city_id, partition_date, unnest(records) AS line FROM snapshots),
statuses AS (SELECT *, unnest(line.lineStatuses) AS status FROM lines),
items AS (
    SELECT city_id, partition_date, 'no_records' AS outcome
    FROM snapshots
    WHERE coalesce(len(records), 0) = 0
    UNION ALL
    SELECT city_id, partition_date, 'no_statuses'
    FROM lines
    WHERE coalesce(len(line.lineStatuses), 0) = 0
    UNION ALL
    SELECT
        city_id,
        partition_date,
        CASE
            WHEN line.id IS NULL THEN 'null_line_id'
            WHEN status.statusSeverity IS NULL THEN 'null_severity'
            WHEN regexp_full_match(status.statusSeverity, ' *[+-]?\d+ *')
                AND try_cast(status.statusSeverity AS int) IS NOT NULL THEN 'kept'
            ELSE 'bad_severity'
        END
    FROM statuses
)
SELECT city_id, partition_date, outcome, count(*) AS items FROM items GROUP BY ALL
