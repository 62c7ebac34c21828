"""plantmetrics: factory machine telemetry analytics on Spark.

Landed telemetry is cleaned into typed readings, rolled up into five-minute
windows per machine, scanned per machine for counters and episodes, and
served to dashboard views; the same operators run on batch tables and on
Structured Streaming.
"""

__version__ = "0.1.0"
