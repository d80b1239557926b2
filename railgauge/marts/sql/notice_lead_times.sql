-- uses: disruption_episodes, disruptions_to_silver
WITH mentions AS (
    SELECT
        city_id,
        unnest(affected_lines) AS line_id,
        date_trunc('hour', ingested_at) AS hour_utc,
        notice_id
    FROM disruptions_to_silver
),
first_mentions AS (
    SELECT city_id, line_id, notice_id, min(hour_utc) AS announced_hour FROM mentions GROUP BY ALL
)
SELECT
    e.city_id,
    e.line_id,
    start_hour,
    duration_hours,
    notice_id,
    datediff('hour', announced_hour, start_hour) AS lead_hours
FROM disruption_episodes e
LEFT JOIN (mentions JOIN first_mentions USING (city_id, line_id, notice_id)) m
    ON m.city_id = e.city_id
    AND m.line_id = e.line_id
    AND m.hour_utc >= start_hour
    AND m.hour_utc < end_hour
QUALIFY row_number() OVER (
    PARTITION BY e.city_id, e.line_id, start_hour ORDER BY announced_hour, notice_id
) = 1
