-- uses: status_weather_hourly, status_forecast_asof
SELECT
    city_id, line_id, hour_utc,
    s.is_disrupted AS label,
    f.temperature_c, f.precipitation_mm, f.wind_speed_kmh, f.visibility_m, f.weather_code,
    f.cloud_cover_pct, hour_of_day, day_of_week, is_peak_hour,
    min(severity) OVER (
        PARTITION BY city_id, line_id ORDER BY hour_utc
        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ) AS previous_severity,
    avg(s.is_disrupted::int) OVER (
        PARTITION BY city_id, line_id ORDER BY hour_utc
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ) AS line_rate_24h,
    avg(s.is_disrupted::int) OVER (
        PARTITION BY city_id ORDER BY hour_utc
        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ) AS city_rate_1h,
    CASE WHEN hour_utc < TIMESTAMP '2024-03-31 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM status_weather_hourly s
JOIN status_forecast_asof f USING (city_id, line_id, hour_utc)
