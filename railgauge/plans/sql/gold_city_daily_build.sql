-- uses: line_hour_status, weather_hour_latest
SELECT
    city_id,
    hour_utc::date AS utc_date,
    count(DISTINCT line_id) AS line_count,
    count(line_id) AS line_hours,
    count(*) FILTER (is_disrupted) AS disrupted_hours,
    avg(is_disrupted::int) AS disruption_rate,
    min(severity) AS worst_severity,
    count(is_heavy_rain) AS weather_hours,
    count(*) FILTER (is_heavy_rain) AS heavy_rain_hours,
    max(precipitation_mm) AS max_precipitation_mm
FROM (FROM line_hour_status UNION ALL BY NAME FROM weather_hour_latest)
GROUP BY ALL
