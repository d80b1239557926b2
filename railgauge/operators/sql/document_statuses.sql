-- The silver status rows of JSON envelopes.
-- uses: json_documents
WITH lines AS (
    SELECT * EXCLUDE (records), unnest(json_extract(records, '$[*]')) AS line
    FROM json_documents
    WHERE feed = 'line_status'
),
statuses AS (
    SELECT *, unnest(json_extract(line, '$.lineStatuses[*]')) AS status FROM lines
)
SELECT
    * EXCLUDE (line, status),
    line ->> 'id' AS line_id,
    line ->> 'name' AS line_name,
    line ->> 'modeName' AS mode_name,
    try_cast(status ->> 'id' AS bigint) AS status_id,
    try_cast(status ->> 'statusSeverity' AS int) AS severity,
    status ->> 'statusSeverityDescription' AS severity_description,
    status ->> 'reason' AS reason
FROM statuses
WHERE line_id IS NOT NULL
    AND severity IS NOT NULL
    AND regexp_full_match(status ->> 'statusSeverity', ' *[+-]?\d+ *')
