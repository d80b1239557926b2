-- uses: judged_responses
WITH runs AS (
    SELECT
        city_id,
        feed,
        scheduled_at,
        count(*) FILTER (is_good) AS good,
        count(*) FILTER (NOT is_good) AS bad,
        max(attempt) AS last_attempt
    FROM judged_responses
    GROUP BY ALL
)
SELECT
    city_id,
    feed,
    scheduled_at::date AS run_date,
    count(*) AS runs,
    sum(good + bad)::bigint AS requests,
    sum(bad)::bigint AS failed_requests,
    count(*) FILTER (last_attempt > 1) AS retried_runs,
    count(*) FILTER (good = 0) AS lost_runs,
    count(*) FILTER (good > 1) AS replaced_runs
FROM runs
GROUP BY ALL
