-- Every delivered snapshot of the three feeds, with its times read.
SELECT
    feed,
    snapshot_id,
    city_id,
    date_trunc('hour', timezone('UTC', folder_hour)) AS hour_utc,
    timezone('UTC', folder_hour)::date AS partition_date,
    timezone('UTC', landed_at) AS landed_at,
    timezone('UTC', folder_hour) AS folder_hour,
    ingested_at AS ingested_at_text,
    CASE
        WHEN regexp_full_match(
            ingested_at,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        )
        THEN timezone('UTC', try_cast(ingested_at AS timestamptz))
    END AS ingested_at
FROM (
    SELECT 'line_status' AS feed, * EXCLUDE (records) FROM status_snapshots
    UNION ALL BY NAME
    SELECT 'disruptions' AS feed, * EXCLUDE (records) FROM disruption_snapshots
    UNION ALL BY NAME
    SELECT 'forecast' AS feed, * EXCLUDE (records) FROM weather_snapshots
)
