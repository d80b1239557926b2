-- uses: status_silver_backfill, weather_silver_backfill
WITH status AS (
    SELECT
        'status' AS table_name,
        count(*) AS tested_rows,
        count(*) - count(ingested_at) AS ingested_at_not_null,
        count(*) - count(line_name) AS line_name_not_null,
        count(*) FILTER (severity < 0 OR severity > 20) AS severity_range,
        count(*) FILTER (severity < 10 AND reason IS NULL) AS reason_when_disrupted,
        count(*) - count(DISTINCT silver) AS unique_rows
    FROM status_silver_backfill silver
),
weather AS (
    SELECT
        'weather' AS table_name,
        count(*) AS tested_rows,
        count(*) - count(ingested_at) AS ingested_at_not_null,
        count(*) - count(temperature_c) AS temperature_not_null,
        count(*) FILTER (precipitation_mm < 0) AS precipitation_not_negative,
        count(*) FILTER (cloud_cover_pct < 0 OR cloud_cover_pct > 100) AS cloud_cover_range,
        count(*) - count(DISTINCT (snapshot_id, hour_utc)) AS unique_hours
    FROM weather_silver_backfill
)
SELECT table_name, test_name, tested_rows, failed_rows, failed_rows = 0 AS passed
FROM (
    UNPIVOT (FROM status UNION ALL BY NAME FROM weather)
    ON COLUMNS(* EXCLUDE (table_name, tested_rows))
    INTO NAME test_name VALUE failed_rows
)
