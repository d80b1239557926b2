"""Models that predict and explain disruptions from the weather, fitted with Spark MLlib.

Train/test splits are always time-based: a model and its feature preprocessing are fitted on the
hours before a cutoff and evaluated on the hours after it.
"""
