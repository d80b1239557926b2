-- uses: line_hour_status
WITH league AS (
    SELECT
        city_id,
        date_trunc('week', hour_utc)::date AS week_start,
        line_id,
        count(*) AS line_hours,
        count(*) FILTER (is_disrupted) AS disrupted_hours,
        row_number() OVER (
            PARTITION BY city_id, week_start ORDER BY disrupted_hours DESC, line_id
        )::int AS place
    FROM line_hour_status
    GROUP BY city_id, week_start, line_id
    HAVING disrupted_hours > 0
)
SELECT
    this.city_id, this.week_start, this.place, this.line_id, this.line_hours, this.disrupted_hours,
    previous.place AS previous_place
FROM league this
LEFT JOIN league previous
    ON previous.city_id = this.city_id
    AND previous.line_id = this.line_id
    AND previous.week_start = this.week_start - 7
WHERE this.place <= 3
