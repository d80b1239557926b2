-- uses: disruption_episodes
WITH lengths AS (
    SELECT
        city_id,
        duration_hours,
        (
            SELECT count(*)
            FROM disruption_episodes other
            WHERE other.city_id = e.city_id AND other.duration_hours >= e.duration_hours
        ) AS at_risk,
        count(*) FILTER (recovered) AS recoveries,
        count(*) FILTER (NOT recovered) AS censored
    FROM disruption_episodes e
    GROUP BY city_id, duration_hours
)
SELECT
    *,
    product(1 - recoveries / at_risk) OVER (PARTITION BY city_id ORDER BY duration_hours)
        AS still_disrupted
FROM lengths
