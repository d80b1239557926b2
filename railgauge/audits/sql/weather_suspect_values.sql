-- uses: latest_forecast_hours
WITH limits (measure, lowest, highest, largest_spike) AS (
    VALUES
        ('temperature_c', -60, 60, 8),
        ('precipitation_mm', 0, 300, NULL),
        ('wind_speed_kmh', 0, 300, 40),
        ('visibility_m', 0, 200000, NULL),
        ('cloud_cover_pct', 0, 100, NULL)
),
measured AS (
    SELECT city_id, hour_utc, snapshot_id, measure, value
    FROM latest_forecast_hours
    UNPIVOT (value FOR measure IN (
        temperature_c, precipitation_mm, wind_speed_kmh, visibility_m, cloud_cover_pct
    ))
)
SELECT
    m.*,
    CASE
        WHEN m.value NOT BETWEEN lowest AND highest THEN 'out_of_range'
        WHEN m.value - before.value > largest_spike AND m.value - after.value > largest_spike
            OR before.value - m.value > largest_spike AND after.value - m.value > largest_spike
        THEN 'spike'
    END AS fault
FROM measured m
JOIN limits USING (measure)
LEFT JOIN measured before
    ON (before.city_id, before.measure, before.hour_utc)
        = (m.city_id, m.measure, m.hour_utc - INTERVAL 1 HOUR)
LEFT JOIN measured after
    ON (after.city_id, after.measure, after.hour_utc)
        = (m.city_id, m.measure, m.hour_utc + INTERVAL 1 HOUR)
WHERE fault IS NOT NULL
