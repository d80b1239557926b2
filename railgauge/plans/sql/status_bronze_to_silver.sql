-- uses: document_statuses
SELECT
    city_id, line_id, line_name, mode_name, status_id, severity, severity_description, reason,
    ingested_at,
    severity < 10 AS is_disrupted,
    partition_date
FROM document_statuses
WHERE origin = 'files'
