-- The latest entry of every city and hour, up to any date.
-- uses: forecast_entries
SELECT *, date_trunc('hour', observed_at) AS hour_utc
FROM forecast_entries
WHERE ingested_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_id, hour_utc ORDER BY ingested_at DESC, snapshot_id DESC, position DESC
) = 1
