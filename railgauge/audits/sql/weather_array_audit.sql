WITH snapshots AS (
    SELECT city_id, timezone('UTC', folder_hour)::date AS partition_date, records.hourly AS h
    FROM (SELECT DISTINCT ON (snapshot_id) * FROM weather_snapshots)
),
arrays AS (
    SELECT
        city_id,
        partition_date,
        len(h.time) AS times,
        unnest([
            'time', 'temperature_2m', 'precipitation', 'wind_speed_10m', 'visibility',
            'weather_code', 'cloud_cover', 'relative_humidity_2m'
        ]) AS variable,
        unnest([
            h.time, h.temperature_2m::varchar[], h.precipitation::varchar[],
            h.wind_speed_10m::varchar[], h.visibility::varchar[], h.weather_code::varchar[],
            h.cloud_cover::varchar[], h.relative_humidity_2m::varchar[]
        ]) AS items
    FROM snapshots
)
SELECT
    city_id,
    partition_date,
    variable,
    count(*) AS snapshots,
    count(*) FILTER (items IS NULL) AS null_arrays,
    count(*) FILTER (len(items) < times) AS shorter_arrays,
    count(*) FILTER (len(items) > times) AS longer_arrays,
    coalesce(sum(len(items)), 0)::bigint AS elements,
    coalesce(sum(len(items) - list_count(items)), 0)::bigint AS null_elements
FROM arrays
GROUP BY ALL
