-- uses: line_hour_status
WITH hours AS (
    SELECT city_id, hour_utc, count(*) FILTER (is_disrupted) AS disrupted_lines
    FROM line_hour_status
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER baseline AS baseline_hours,
    avg(disrupted_lines) OVER baseline AS baseline_mean,
    CASE
        WHEN baseline_hours >= 24
            AND min(disrupted_lines) OVER baseline < max(disrupted_lines) OVER baseline
        THEN (disrupted_lines - baseline_mean) / stddev_samp(disrupted_lines) OVER baseline
    END AS z_score
FROM hours
WINDOW baseline AS (
    PARTITION BY city_id ORDER BY hour_utc
    RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
