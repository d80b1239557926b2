-- uses: weather_silver_backfill
WITH versions AS (
    SELECT city_id, hour_utc, ingested_at, snapshot_id, arg_max(precipitation_mm, position) AS mm
    FROM weather_silver_backfill
    WHERE ingested_at IS NOT NULL AND precipitation_mm IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT
        *,
        lag(mm) OVER (PARTITION BY city_id, hour_utc ORDER BY ingested_at, snapshot_id) AS previous
    FROM versions
)
SELECT
    city_id,
    hour_utc,
    count(*) AS versions,
    arg_min(mm, (ingested_at, snapshot_id)) AS first_mm,
    arg_max(mm, (ingested_at, snapshot_id)) AS last_mm,
    count(*) FILTER (mm <> previous) AS revisions,
    max(abs(mm - previous)) AS largest_step_mm,
    count(*) FILTER ((mm > 5) <> (previous > 5)) AS heavy_rain_flips
FROM steps
GROUP BY ALL
