WITH answers AS (SELECT * EXCLUDE (records), unnest(records.hourly) FROM weather_archive),
entries AS (
    SELECT
        request_id, city_id, start_date, end_date, fetched_at,
        unnest(range(len("time"))) AS position,
        unnest("time") AS time_text,
        unnest(temperature_2m) AS temperature_c,
        unnest(precipitation) AS precipitation_mm,
        unnest(wind_speed_10m) AS wind_speed_kmh,
        unnest(visibility) AS visibility_m,
        unnest(weather_code) AS weather_code,
        unnest(cloud_cover) AS cloud_cover_pct,
        unnest(relative_humidity_2m) AS humidity_pct
    FROM answers
),
timed AS (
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
)
SELECT
    city_id,
    date_trunc('hour', observed_at) AS hour_utc,
    observation_time, request_id, temperature_c, precipitation_mm, wind_speed_kmh, visibility_m,
    weather_code, cloud_cover_pct, humidity_pct,
    coalesce(precipitation_mm > 5, false) AS is_heavy_rain
FROM timed
WHERE observation_time::date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (
    PARTITION BY city_id, hour_utc ORDER BY fetched_at DESC, request_id DESC, position DESC
) = 1
