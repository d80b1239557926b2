-- uses: status_silver_backfill, weather_hour_latest
WITH cases AS (
    SELECT
        is_heavy_rain AS is_wet,
        list_distinct([
            lower(word) FOR word IN regexp_extract_all(string_agg(reason, ' '), '\p{L}+')
        ]) AS terms
    FROM status_silver_backfill s
    JOIN weather_hour_latest w
        ON w.city_id = s.city_id AND w.hour_utc = date_trunc('hour', s.ingested_at)
    WHERE severity < 10 AND reason IS NOT NULL
    GROUP BY s.city_id, line_id, hour_utc, is_heavy_rain
)
SELECT
    term,
    count(*) FILTER (is_wet) AS wet_cases,
    count(*) FILTER (NOT is_wet) AS dry_cases,
    avg(is_wet::int) / nullif((SELECT avg(is_wet::int) FROM cases), 0) AS lift
FROM (SELECT is_wet, unnest(terms) AS term FROM cases)
GROUP BY term
HAVING count(*) >= 5
