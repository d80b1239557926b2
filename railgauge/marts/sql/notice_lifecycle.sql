-- uses: disruptions_to_silver, distinct_snapshots
WITH polls AS (
    SELECT city_id, max(ingested_at) AS last_poll
    FROM distinct_snapshots
    WHERE feed = 'disruptions'
        AND snapshot_id IN (SELECT snapshot_id FROM disruption_snapshots WHERE records IS NOT NULL)
    GROUP BY ALL
)
SELECT
    city_id,
    notice_id,
    min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen,
    count(DISTINCT snapshot_id) AS snapshots,
    count(DISTINCT description) AS wordings,
    last(category ORDER BY ingested_at, snapshot_id, position) AS category,
    last(description ORDER BY ingested_at, snapshot_id, position) AS description,
    max(ingested_at) = max(last_poll) AS is_open
FROM disruptions_to_silver
JOIN polls USING (city_id)
WHERE is_valid AND ingested_at IS NOT NULL
GROUP BY city_id, notice_id
