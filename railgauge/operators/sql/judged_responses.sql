-- Each response once, and whether its reply can be landed.
SELECT DISTINCT
    * REPLACE (timezone('UTC', scheduled_at) AS scheduled_at),
    coalesce(
        http_status < 400
            AND CASE WHEN json_valid(body) THEN json_type(body) END
                = CASE WHEN feed = 'forecast' THEN 'OBJECT' ELSE 'ARRAY' END,
        false
    ) AS is_good
FROM api_responses
