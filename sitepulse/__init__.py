"""sitepulse: smart-building telemetry analytics on Spark.

The package turns raw device events, NGSI-LD entity exports and bridge traffic
into DataFrames: flat events, readings, window rollups, z-score fault flags,
thing descriptions, property lookups and platform messages.  Every operator is
a plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst sees one lazy plan per job.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sinks", "sources", "streaming"]
