-- uses: status_silver_backfill
WITH readings AS (
    SELECT city_id, line_id, ingested_at, line_name, mode_name
    FROM status_silver_backfill
    WHERE ingested_at IS NOT NULL AND line_name IS NOT NULL AND mode_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_id, line_id, ingested_at ORDER BY snapshot_id DESC, line_name, mode_name
    ) = 1
),
changes AS (
    SELECT *
    FROM readings
    QUALIFY [line_name, mode_name] IS DISTINCT FROM
        lag([line_name, mode_name]) OVER (PARTITION BY city_id, line_id ORDER BY ingested_at)
)
SELECT
    city_id,
    line_id,
    (row_number() OVER history)::int AS version,
    line_name,
    mode_name,
    ingested_at AS valid_from,
    lead(ingested_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY city_id, line_id ORDER BY ingested_at)
