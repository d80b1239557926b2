-- uses: weather_silver_backfill, weather_archive_load
WITH pairs AS (
    SELECT
        city_id,
        f.temperature_c AS forecast,
        a.temperature_c AS measured,
        hour_utc < TIMESTAMP '2024-03-31 00:00:00' AS trains
    FROM (SELECT DISTINCT * FROM weather_silver_backfill) f
    JOIN weather_archive_load a USING (city_id, hour_utc)
    WHERE ingested_at < hour_utc AND forecast IS NOT NULL AND measured IS NOT NULL
),
fits AS (
    SELECT
        city_id,
        regr_slope(measured, forecast) AS slope,
        regr_intercept(measured, forecast) AS intercept
    FROM pairs
    WHERE trains
    GROUP BY city_id
    HAVING min(forecast) < max(forecast)
)
SELECT
    city_id,
    count(*) FILTER (trains) AS train_pairs,
    count(*) FILTER (NOT trains) AS test_pairs,
    slope,
    intercept,
    sqrt(avg((forecast - measured) ** 2) FILTER (NOT trains)) AS raw_rmse,
    sqrt(avg((slope * forecast + intercept - measured) ** 2) FILTER (NOT trains)) AS corrected_rmse
FROM pairs
LEFT JOIN fits USING (city_id)
GROUP BY ALL
