-- uses: status_weather_hourly
SELECT
    city_id,
    line_id,
    is_peak_hour,
    is_heavy_rain,
    count(*) AS line_hours,
    count(*) FILTER (is_disrupted) AS disrupted_hours,
    disrupted_hours / line_hours AS disruption_rate,
    disruption_rate / nullif(any_value(line_rate), 0) AS relative_rate
FROM (
    SELECT *, avg(is_disrupted::int) OVER (PARTITION BY city_id, line_id) AS line_rate
    FROM status_weather_hourly
    WHERE has_weather
)
GROUP BY city_id, line_id, is_peak_hour, is_heavy_rain
