-- uses: distinct_snapshots, disruptions_to_silver
SELECT n.city_id, notice_id, snapshot_id, landed_at, category, description
FROM disruptions_to_silver n
JOIN distinct_snapshots USING (snapshot_id)
WHERE feed = 'disruptions' AND is_valid
QUALIFY row_number() OVER (
    PARTITION BY n.city_id, notice_id ORDER BY landed_at, snapshot_id, position
) = 1
