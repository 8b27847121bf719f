"""feedhealth: feed-health monitoring on Apache Spark.

Profiles tables and streams into telemetry events (heartbeat, volume,
completeness, freshness), evaluates telemetry into silence and degradation
alerts, and answers visibility questions over alerts and feed coverage.
Everything is expressed with DataFrames, Spark SQL functions and Structured
Streaming so that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
