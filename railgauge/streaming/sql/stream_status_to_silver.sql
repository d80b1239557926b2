-- uses: status_bronze_to_silver
SELECT * FROM status_bronze_to_silver
