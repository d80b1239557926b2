-- uses: line_hour_status
WITH disrupted AS (
    SELECT city_id, line_id, hour_utc, count(*) OVER (PARTITION BY city_id, line_id) AS total
    FROM line_hour_status
    WHERE is_disrupted
)
SELECT
    city_id,
    a.line_id AS line_a,
    b.line_id AS line_b,
    count(*) AS both_hours,
    a.total AS a_hours,
    b.total AS b_hours,
    count(*) / (a.total + b.total - count(*)) AS jaccard
FROM disrupted a
JOIN disrupted b USING (city_id, hour_utc)
WHERE a.line_id < b.line_id
GROUP BY city_id, a.line_id, b.line_id, a.total, b.total
