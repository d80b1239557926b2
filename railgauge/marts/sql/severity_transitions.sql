-- uses: line_hour_status
SELECT
    a.city_id,
    a.severity AS from_severity,
    b.severity AS to_severity,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.city_id, a.severity) AS probability
FROM line_hour_status a
JOIN line_hour_status b
    ON b.city_id = a.city_id AND b.line_id = a.line_id AND b.hour_utc = a.hour_utc + INTERVAL 1 HOUR
GROUP BY a.city_id, a.severity, b.severity
