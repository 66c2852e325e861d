"""dwell: app-usage event analytics on Spark.

Collectors report an app ``OPEN`` or ``CLOSE`` per device.  This package
validates those events against the versioned event contract, sets failing
records aside as dead letters, stores the rest idempotently, pairs them into
sessions, rolls sessions up by minute, hour and day, and answers usage,
pipeline-health and forecasting questions over the resulting tables.

Every operator is a plain function from DataFrames to a DataFrame, shared by
batch and Structured Streaming jobs.  I/O stays in :mod:`dwell.sources`, the
clock is always an argument, and no event data passes through the driver.
"""

__version__ = "0.1.0"
