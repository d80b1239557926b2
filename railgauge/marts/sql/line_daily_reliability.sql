-- uses: status_silver_backfill
WITH readings AS (
    SELECT city_id, line_id, ingested_at, is_disrupted
    FROM status_silver_backfill
    WHERE ingested_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_id, line_id, ingested_at ORDER BY snapshot_id DESC, severity
    ) = 1
),
spans AS (
    SELECT
        *,
        least(
            ingested_at + INTERVAL 1 HOUR,
            lead(ingested_at) OVER (PARTITION BY city_id, line_id ORDER BY ingested_at)
        ) AS ends_at
    FROM readings
),
pieces AS (
    SELECT
        *,
        epoch_us(least(ends_at, (utc_date + 1)::timestamp))
            - epoch_us(greatest(ingested_at, utc_date::timestamp)) AS micros
    FROM (SELECT *, unnest([ingested_at::date, ingested_at::date + 1]) AS utc_date FROM spans)
),
days AS (
    SELECT
        city_id,
        line_id,
        utc_date,
        sum(micros) / 1e6 AS covered_seconds,
        sum(micros * is_disrupted::int) / 1e6 AS disrupted_seconds
    FROM pieces
    WHERE micros > 0
    GROUP BY ALL
)
SELECT
    *,
    1 - disrupted_seconds / covered_seconds AS reliability,
    1 - sum(disrupted_seconds) OVER last_week / sum(covered_seconds) OVER last_week
        AS reliability_7d
FROM days
WINDOW last_week AS (
    PARTITION BY city_id, line_id ORDER BY utc_date
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
)
