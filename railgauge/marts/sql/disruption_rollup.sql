-- uses: line_hour_status
SELECT
    CASE grouping(city_id, mode_name, line_id)
        WHEN 0 THEN 'line' WHEN 1 THEN 'mode' WHEN 3 THEN 'city' ELSE 'all'
    END AS level,
    city_id,
    mode_name,
    line_id,
    count(*) AS line_hours,
    count(*) FILTER (is_disrupted) AS disrupted_hours,
    avg(is_disrupted::int) AS disruption_rate,
    count(DISTINCT hour_utc) FILTER (is_disrupted) AS affected_hours
FROM line_hour_status
GROUP BY ROLLUP (city_id, mode_name, line_id)
