-- uses: line_hour_status
SELECT
    city_id,
    hour(local_time)::int AS hour_of_day,
    count(*) AS line_hours,
    avg(is_disrupted::int) FILTER (dayname(local_time) = 'Sunday') AS rate_sun,
    avg(is_disrupted::int) FILTER (dayname(local_time) = 'Monday') AS rate_mon,
    avg(is_disrupted::int) FILTER (dayname(local_time) = 'Tuesday') AS rate_tue,
    avg(is_disrupted::int) FILTER (dayname(local_time) = 'Wednesday') AS rate_wed,
    avg(is_disrupted::int) FILTER (dayname(local_time) = 'Thursday') AS rate_thu,
    avg(is_disrupted::int) FILTER (dayname(local_time) = 'Friday') AS rate_fri,
    avg(is_disrupted::int) FILTER (dayname(local_time) = 'Saturday') AS rate_sat
FROM (
    SELECT *, timezone('Europe/London', timezone('UTC', hour_utc)) AS local_time
    FROM line_hour_status
)
GROUP BY ALL
