"""logbeam: app-telemetry and log analytics on Spark.

Typed parsing of collector lines, daily and weekly active devices, region, OS
and version breakdowns, sliding-window counts, online devices and sessions,
plus reports over call, person, score, access-log and sales records.  Every
job is a DataFrame plan; streaming jobs are Structured Streaming queries.
"""

__version__ = "0.1.0"
