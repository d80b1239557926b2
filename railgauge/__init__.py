"""Transit status and weather analytics on Apache Spark.

Hourly API snapshots are landed as raw JSON (bronze), flattened into validated Parquet tables
(silver) and combined into marts and models (gold) that relate disruptions to the weather.
"""

__version__ = "0.1.0"
