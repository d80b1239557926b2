-- uses: line_hour_status
SELECT
    city_id,
    line_id,
    min(hour_utc) AS first_hour,
    max(hour_utc) AS last_hour,
    count(*) AS listed_hours,
    min(hour_utc) >= min(min(hour_utc)) OVER city + INTERVAL 48 HOUR AS opened,
    max(hour_utc) <= max(max(hour_utc)) OVER city - INTERVAL 48 HOUR AS retired
FROM line_hour_status
GROUP BY city_id, line_id
WINDOW city AS (PARTITION BY city_id)
