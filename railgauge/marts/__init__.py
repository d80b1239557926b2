"""Data marts for disruptions, weather and the relationship between them.

Each module provides DataFrame-to-DataFrame transforms, which also work on stored silver or gold
tables, and `(spark, data_dir)` entry points that apply them to a whole dataset.
"""
