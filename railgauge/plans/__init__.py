"""Batch jobs that move data between zones. Each is safe to rerun or restart after an interruption.

Each module provides the job's entry point, which takes root paths and dates, and a
`(spark, data_dir)` function that runs the job on a full dataset and returns the stored output.
"""
