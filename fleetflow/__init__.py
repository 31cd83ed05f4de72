"""Fleet telemetry analytics on Spark.

Decodes JSON frames of vehicle sensor readings, tracks each vehicle's
online/offline status, sums battery-charge and odometer readings per minute
and counts words in text topics -- as batch DataFrame jobs over topic dumps
and as Structured Streaming queries over live topics.
"""

__version__ = "0.1.0"
