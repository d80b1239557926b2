-- uses: distinct_snapshots
WITH elements AS (
    SELECT snapshot_id, unnest(range(len(records)))::int AS position, unnest(records) AS raw_text
    FROM (SELECT DISTINCT snapshot_id, records FROM disruption_snapshots)
),
notices AS (
    SELECT
        *,
        CASE
            WHEN json_valid(raw_text)
            THEN CASE WHEN json_type(raw_text, '$.id') = 'VARCHAR' THEN raw_text::json END
        END AS notice
    FROM elements
)
SELECT
    snapshot_id,
    position,
    city_id,
    notice IS NOT NULL AS is_valid,
    notice ->> 'id' AS notice_id,
    CASE WHEN json_type(notice, '$.category') = 'VARCHAR' THEN notice ->> 'category' END
        AS category,
    CASE WHEN json_type(notice, '$.description') = 'VARCHAR' THEN notice ->> 'description' END
        AS description,
    list_sort(list_distinct([
        json_extract_string(line, '$')
        FOR line IN json_extract(notice, '$.affectedLines[*]')
        IF json_type(line) = 'VARCHAR'
    ])) AS affected_lines,
    ingested_at,
    partition_date
FROM notices
JOIN distinct_snapshots USING (snapshot_id)
WHERE feed = 'disruptions'
