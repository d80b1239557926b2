-- The readable hours of every delivered forecast snapshot that has all its arrays.
-- uses: distinct_snapshots
WITH forecasts AS (SELECT snapshot_id, unnest(records.hourly) FROM weather_snapshots),
entries AS (
    SELECT
        snapshot_id,
        unnest(range(len("time")))::int AS position,
        unnest("time") AS time_text,
        unnest(temperature_2m) AS temperature_c,
        unnest(precipitation) AS precipitation_mm,
        unnest(wind_speed_10m) AS wind_speed_kmh,
        unnest(visibility) AS visibility_m,
        unnest(weather_code) AS weather_code,
        unnest(cloud_cover) AS cloud_cover_pct,
        unnest(relative_humidity_2m) AS humidity_pct
    FROM forecasts
    WHERE len(temperature_2m) + len(precipitation) + len(wind_speed_10m) + len(visibility)
        + len(weather_code) + len(cloud_cover) IS NOT NULL
)
SELECT
    entries.*,
    city_id,
    ingested_at,
    partition_date,
    coalesce(precipitation_mm > 5, false) AS is_heavy_rain,
    CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
        THEN try_cast(time_text || ':00' AS timestamp)
    END AS observation_time,
    CASE
        WHEN timezone('Europe/London', timezone('UTC', observation_time - INTERVAL 1 HOUR))
            = observation_time
        THEN observation_time - INTERVAL 1 HOUR
        ELSE observation_time
    END AS observed_at
FROM entries
JOIN distinct_snapshots USING (snapshot_id)
WHERE feed = 'forecast' AND observed_at IS NOT NULL
