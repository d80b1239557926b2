-- uses: line_hour_status, disruptions_to_silver
WITH covered AS (
    SELECT
        city_id,
        line_id,
        date_trunc('hour', ingested_at) AS hour_utc,
        count(DISTINCT notice_id) AS notices
    FROM (SELECT *, unnest(affected_lines) AS line_id FROM disruptions_to_silver)
    WHERE ingested_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    city_id,
    line_id,
    hour_utc,
    CASE
        WHEN is_disrupted AND notices > 0 THEN 'both'
        WHEN is_disrupted THEN 'status_only'
        ELSE 'notice_only'
    END AS agreement,
    severity,
    coalesce(notices, 0) AS notices
FROM line_hour_status
FULL JOIN covered USING (city_id, line_id, hour_utc)
WHERE is_disrupted OR notices > 0
