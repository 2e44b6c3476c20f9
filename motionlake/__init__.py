"""Motion telemetry analytics on Spark.

Phones post batches of sensor readings; this library validates and normalises
them, flattens them into a typed time series, averages every channel over
event-time windows (in batch or under Structured Streaming), keeps the
revisions as a changelog and serves the newest results as chart series.
"""

__version__ = "0.1.0"
