-- uses: line_hour_status
WITH runs AS (
    SELECT
        *,
        hour_utc - to_hours(row_number() OVER (PARTITION BY city_id, line_id ORDER BY hour_utc))
            AS run
    FROM line_hour_status
    WHERE is_disrupted
),
episodes AS (
    SELECT
        city_id,
        line_id,
        min(hour_utc) AS start_hour,
        max(hour_utc) + INTERVAL 1 HOUR AS end_hour,
        count(*) AS duration_hours,
        arg_min(severity, hour_utc) AS first_severity,
        min(severity) AS worst_severity
    FROM runs
    GROUP BY city_id, line_id, run
)
SELECT e.*, s.line_id IS NOT NULL AS recovered
FROM episodes e
LEFT JOIN line_hour_status s
    ON s.city_id = e.city_id AND s.line_id = e.line_id AND s.hour_utc = e.end_hour
