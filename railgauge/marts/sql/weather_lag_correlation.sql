-- uses: line_hour_status, weather_hour_latest
WITH shares AS (
    SELECT city_id, hour_utc, count(*) FILTER (is_disrupted) / count(*) AS disrupted_share
    FROM line_hour_status
    GROUP BY ALL
),
readings AS (
    UNPIVOT weather_hour_latest
    ON temperature_c, precipitation_mm, wind_speed_kmh, visibility_m, cloud_cover_pct
    INTO NAME measure VALUE reading
)
SELECT
    s.city_id,
    measure,
    lag_hours,
    count(*) AS pairs,
    CASE
        WHEN min(reading) < max(reading) AND min(disrupted_share) < max(disrupted_share)
        THEN corr(disrupted_share, reading)
    END AS correlation
FROM (SELECT *, unnest(range(7))::int AS lag_hours FROM shares) s
JOIN readings w ON w.city_id = s.city_id AND w.hour_utc = s.hour_utc - to_hours(lag_hours)
GROUP BY ALL
