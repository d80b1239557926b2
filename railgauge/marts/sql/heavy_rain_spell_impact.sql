-- uses: line_hour_status, weather_hour_latest
WITH rain AS (
    SELECT
        *, hour_utc - to_hours(row_number() OVER (PARTITION BY city_id ORDER BY hour_utc)) AS run
    FROM weather_hour_latest
    WHERE precipitation_mm > 5
),
spells AS (
    SELECT
        city_id,
        min(hour_utc) AS start_hour,
        max(hour_utc) + INTERVAL 1 HOUR AS end_hour,
        sum(precipitation_mm) AS precipitation_mm
    FROM rain
    GROUP BY city_id, run
)
SELECT
    spells.*,
    avg(is_disrupted::int) FILTER (hour_utc < start_hour) AS rate_before,
    avg(is_disrupted::int) FILTER (hour_utc >= start_hour AND hour_utc < end_hour) AS rate_during,
    avg(is_disrupted::int) FILTER (hour_utc >= end_hour) AS rate_after
FROM spells
LEFT JOIN line_hour_status s
    ON s.city_id = spells.city_id
    AND hour_utc >= start_hour - INTERVAL 3 HOURS
    AND hour_utc < end_hour + INTERVAL 3 HOURS
GROUP BY ALL
