-- uses: weather_hour_latest
WITH spine AS (
    SELECT
        city_id,
        unnest(generate_series(min(hour_utc), max(hour_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM weather_hour_latest
    GROUP BY city_id
),
known AS (
    UNPIVOT (SELECT city_id, hour_utc, temperature_c, wind_speed_kmh FROM weather_hour_latest)
    ON temperature_c, wind_speed_kmh INTO NAME measure VALUE reading
),
holes AS (
    SELECT
        *,
        date_diff('hour', hour_utc, lead(hour_utc) OVER series) AS span,
        lead(reading) OVER series - reading AS rise
    FROM known
    WINDOW series AS (PARTITION BY city_id, measure ORDER BY hour_utc)
    QUALIFY span <= 6
),
bridges AS (
    SELECT
        city_id,
        hour_utc + to_hours(step) AS hour_utc,
        max(reading + rise * step / span) FILTER (measure = 'temperature_c') AS temperature,
        max(reading + rise * step / span) FILTER (measure = 'wind_speed_kmh') AS wind
    FROM (SELECT *, unnest(range(1, span)) AS step FROM holes)
    GROUP BY ALL
)
SELECT
    city_id,
    hour_utc,
    snapshot_id IS NOT NULL AS has_row,
    coalesce(temperature_c, temperature) AS temperature_c,
    temperature IS NOT NULL AS temperature_filled,
    coalesce(wind_speed_kmh, wind) AS wind_speed_kmh,
    wind IS NOT NULL AS wind_filled,
    precipitation_mm
FROM spine
LEFT JOIN weather_hour_latest USING (city_id, hour_utc)
LEFT JOIN bridges USING (city_id, hour_utc)
