"""Statistical and machine learning models.

Aggregation runs in Spark and channel labels stay in DataFrames, so there is no limit on channel
cardinality.
"""
