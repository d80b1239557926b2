-- Per city and object key, the good reply that was fetched last.
-- uses: judged_responses
SELECT
    city_id,
    feed,
    CASE WHEN feed = 'forecast' THEN 'weather/' ELSE 'transit/' END || feed
        || strftime(scheduled_at, '/year=%Y/month=%m/day=%d/hour=%H/%Y%m%d_%H%M%S.json')
        AS object_key,
    response_id,
    replace(strftime(scheduled_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ingested_at,
    scheduled_at::date AS partition_date,
    body::json AS records
FROM judged_responses
WHERE is_good AND feed IN ('line_status', 'disruptions', 'forecast')
QUALIFY row_number() OVER (
    PARTITION BY city_id, object_key ORDER BY fetched_at DESC, response_id DESC
) = 1
