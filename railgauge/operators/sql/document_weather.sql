-- The hours of JSON forecasts, future ones included.
-- uses: json_documents
WITH forecasts AS (
    SELECT
        * EXCLUDE (records),
        unnest(from_json(records -> 'hourly', '{
            "time": ["varchar"], "temperature_2m": ["double"], "precipitation": ["double"],
            "wind_speed_10m": ["double"], "visibility": ["double"], "weather_code": ["bigint"],
            "cloud_cover": ["double"]
        }'))
    FROM json_documents
    WHERE feed = 'forecast'
),
entries AS (
    SELECT
        origin, city_id, partition_date, folder_hour, landed_at, ingested_at,
        unnest(range(len("time"))) AS position,
        unnest("time") AS time_text,
        unnest(temperature_2m) AS temperature_c,
        unnest(precipitation) AS precipitation_mm,
        unnest(wind_speed_10m) AS wind_speed_kmh,
        unnest(visibility) AS visibility_m,
        unnest(weather_code) AS weather_code,
        unnest(cloud_cover) AS cloud_cover_pct
    FROM forecasts
    WHERE len(temperature_2m) + len(precipitation) + len(wind_speed_10m) + len(visibility)
        + len(weather_code) + len(cloud_cover) IS NOT NULL
)
SELECT
    *,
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
