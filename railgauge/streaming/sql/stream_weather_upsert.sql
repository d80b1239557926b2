-- uses: weather_hour_latest
SELECT * EXCLUDE (is_forecast) FROM weather_hour_latest
