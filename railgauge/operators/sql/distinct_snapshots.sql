-- Each snapshot once, however often it was delivered.
-- uses: snapshot_deliveries
SELECT DISTINCT * FROM snapshot_deliveries
