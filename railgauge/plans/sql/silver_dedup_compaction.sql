-- uses: weather_silver_backfill
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY partition_date, city_id, hour_utc
            ORDER BY ingested_at DESC NULLS LAST, snapshot_id DESC, position DESC
        ) = 1 AS stays
    FROM weather_silver_backfill
)
SELECT
    partition_date,
    city_id,
    count(*) AS rows_before,
    count(*) FILTER (stays) AS rows_after,
    count(*) FILTER (stays AND is_heavy_rain) AS heavy_rain_rows,
    sum(precipitation_mm) FILTER (stays) AS precipitation_mm
FROM ranked
GROUP BY ALL
