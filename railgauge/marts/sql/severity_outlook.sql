-- Carries the whole distribution over severities forward, one hour at a time.
-- uses: line_hour_status, severity_transitions
WITH RECURSIVE moves AS (
    SELECT
        city_id,
        from_severity AS severity,
        coalesce(to_severity, from_severity) AS to_severity,
        coalesce(probability, 1) AS probability
    FROM (SELECT DISTINCT city_id, severity AS from_severity FROM line_hour_status)
    LEFT JOIN severity_transitions USING (city_id, from_severity)
),
walk AS (
    SELECT DISTINCT
        city_id, severity AS from_severity, 0 AS hours_ahead, severity,
        1::double AS mass, 1::double AS unbroken_mass
    FROM moves
    UNION ALL
    SELECT
        city_id, from_severity, hours_ahead + 1, to_severity,
        sum(mass * probability),
        sum(unbroken_mass * probability * (to_severity < 10)::int)
    FROM walk
    JOIN moves USING (city_id, severity)
    WHERE hours_ahead < 24
    GROUP BY ALL
)
SELECT
    city_id,
    from_severity,
    hours_ahead,
    sum(mass * (severity < 10)::int) AS disrupted_probability,
    sum(unbroken_mass) AS unbroken_probability
FROM walk
WHERE hours_ahead > 0
GROUP BY ALL
