"""Structured Streaming jobs that process feed data as it lands.

Each `start_*` function takes streaming DataFrames and a `StreamJob`, which sets the root directory
for the job's tables and checkpoints. Restarting a job with the same root resumes it. Functions
that take `(spark, data_dir)` stream an entire dataset through a job and return its output table.
"""
