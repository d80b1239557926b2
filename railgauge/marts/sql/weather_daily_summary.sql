-- uses: weather_hour_latest
WITH hours AS (
    SELECT
        *,
        timezone('Europe/London', timezone('UTC', hour_utc))::date AS local_date,
        count(weather_code) OVER (PARTITION BY city_id, local_date, weather_code) AS code_hours
    FROM weather_hour_latest
)
SELECT
    city_id,
    local_date,
    count(*) AS weather_hours,
    count(*) FILTER (precipitation_mm > 5) AS heavy_rain_hours,
    min(temperature_c) AS min_temperature_c,
    avg(temperature_c) AS mean_temperature_c,
    max(temperature_c) AS max_temperature_c,
    sum(precipitation_mm) AS precipitation_mm,
    max(wind_speed_kmh) AS max_wind_speed_kmh,
    min(visibility_m) AS min_visibility_m,
    last(weather_code ORDER BY code_hours, weather_code) AS usual_weather_code
FROM hours
GROUP BY ALL
