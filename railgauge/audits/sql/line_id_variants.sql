-- uses: status_silver_backfill
WITH spellings AS (
    SELECT
        city_id,
        line_id,
        count(*) AS status_rows,
        min(ingested_at) AS first_seen,
        max(ingested_at) AS last_seen
    FROM status_silver_backfill
    GROUP BY ALL
)
SELECT
    *,
    first_value(line_id) OVER (
        PARTITION BY city_id, lower(trim(line_id, ' ')) ORDER BY status_rows DESC, line_id
    ) AS usual_line_id
FROM spellings
QUALIFY line_id <> usual_line_id
