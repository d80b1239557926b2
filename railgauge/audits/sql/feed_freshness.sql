-- uses: snapshot_deliveries
WITH expected AS (
    SELECT city_id, unnest(['line_status', 'disruptions', 'forecast']) AS feed
    FROM (SELECT DISTINCT city_id FROM snapshot_deliveries)
),
latest AS (
    SELECT city_id, feed, max(hour_utc) AS last_hour
    FROM expected LEFT JOIN snapshot_deliveries USING (city_id, feed)
    GROUP BY city_id, feed
),
ages AS (
    SELECT *, date_diff('hour', last_hour, max(last_hour) OVER ()) AS hours_behind FROM latest
)
SELECT
    *,
    CASE WHEN hours_behind < 2 THEN 'fresh' WHEN hours_behind < 24 THEN 'stale' ELSE 'silent' END
        AS state
FROM ages
