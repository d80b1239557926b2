-- uses: status_weather_hourly, latest_forecast_hours
WITH strata AS (
    SELECT
        city_id,
        count(*) FILTER (is_heavy_rain) AS wet,
        count(*) FILTER (is_heavy_rain AND is_disrupted) AS wet_disrupted,
        count(*) FILTER (NOT is_heavy_rain) AS dry,
        count(*) FILTER (NOT is_heavy_rain AND is_disrupted) AS dry_disrupted
    FROM (SELECT * EXCLUDE (is_heavy_rain) FROM status_weather_hourly)
    JOIN latest_forecast_hours USING (city_id, hour_utc)
    GROUP BY city_id, line_id, is_peak_hour
    HAVING wet > 0 AND dry > 0
)
SELECT
    city_id,
    sum(wet)::bigint AS wet_line_hours,
    sum(wet_disrupted)::bigint AS disrupted_hours,
    sum(wet * dry_disrupted / dry) AS expected_hours,
    disrupted_hours - expected_hours AS excess_hours,
    sum(wet_disrupted * dry / (wet + dry)) / nullif(sum(dry_disrupted * wet / (wet + dry)), 0)
        AS risk_ratio
FROM strata
GROUP BY city_id
