-- uses: status_silver_backfill
SELECT reason, count(*) AS estimated_rows, (sum(count(*)) OVER ())::bigint AS total_rows
FROM status_silver_backfill
WHERE severity < 10 AND reason IS NOT NULL
GROUP BY reason
QUALIFY 100 * estimated_rows >= total_rows
