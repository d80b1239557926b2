-- uses: line_hour_status
SELECT
    now.city_id,
    now.line_id,
    count(*) FILTER (NOT now.is_disrupted) AS good_hours,
    count(*) FILTER (NOT now.is_disrupted AND next.is_disrupted) AS failures,
    count(*) FILTER (now.is_disrupted) AS disrupted_hours,
    count(*) FILTER (now.is_disrupted AND NOT next.is_disrupted) AS recoveries,
    good_hours / nullif(failures, 0) AS mean_hours_to_failure,
    disrupted_hours / nullif(recoveries, 0) AS mean_hours_to_recovery
FROM line_hour_status now
JOIN line_hour_status next
    ON next.city_id = now.city_id
    AND next.line_id = now.line_id
    AND next.hour_utc = now.hour_utc + INTERVAL 1 HOUR
GROUP BY now.city_id, now.line_id
