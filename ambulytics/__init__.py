"""ambulytics: emergency-response analytics on Spark.

Validates raw incident feeds, models them as star, normalized and natural-key
core tables, and computes service-level breaches, rankings, rolling trends,
percentiles, dashboard tables, governed role views and event-time stream
metrics. Every job is a composition of Spark DataFrame operators; the caller
supplies the SparkSession and the input and output locations.
"""

__version__ = "0.1.0"
