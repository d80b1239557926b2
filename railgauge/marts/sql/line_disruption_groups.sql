-- uses: line_hour_status, line_co_disruption
WITH RECURSIVE links AS (
    SELECT city_id, unnest([line_a, line_b]) AS member, unnest([line_b, line_a]) AS neighbour
    FROM line_co_disruption
    WHERE both_hours >= 3 AND 4 * both_hours >= a_hours + b_hours - both_hours
),
reach AS (
    SELECT city_id, line_id, line_id AS member FROM line_hour_status
    UNION
    SELECT city_id, line_id, neighbour FROM reach JOIN links USING (city_id, member)
)
SELECT city_id, line_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
