-- uses: latest_forecast_hours
WITH bands (measure, edges) AS (
    VALUES
        ('temperature_c', [0, 5, 10, 15]),
        ('precipitation_mm', [0, 1, 5, 10]),
        ('wind_speed_kmh', [10, 20, 30, 50]),
        ('visibility_m', [1000, 5000, 10000, 20000]),
        ('cloud_cover_pct', [20, 40, 60, 80])
),
banded AS (
    SELECT
        measure,
        CASE WHEN hour_utc >= TIMESTAMP '2024-03-31' THEN date_trunc('week', hour_utc)::date END
            AS week_start,
        len([edge FOR edge IN edges IF value > edge]) AS band
    FROM latest_forecast_hours
    UNPIVOT (value FOR measure IN (
        temperature_c, precipitation_mm, wind_speed_kmh, visibility_m, cloud_cover_pct
    ))
    JOIN bands USING (measure)
),
shares AS (
    SELECT
        measure,
        week_start,
        each_band,
        count(*) AS hours,
        (count(*) FILTER (band = each_band) + 0.5::double) / (count(*) + 2.5::double) AS share
    FROM (SELECT *, unnest(range(5)) AS each_band FROM banded)
    GROUP BY ALL
)
SELECT
    now.measure,
    now.week_start,
    now.hours,
    sum((now.share - before.share) * ln(now.share / before.share)) AS stability_index,
    stability_index > 0.25 AS has_drifted
FROM shares now
LEFT JOIN shares before
    ON before.measure = now.measure AND before.each_band = now.each_band
    AND before.week_start IS NULL
WHERE now.week_start IS NOT NULL
GROUP BY now.measure, now.week_start, now.hours
