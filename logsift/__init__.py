"""logsift: security-log analytics on Spark.

Reads syslog events (from tables, files or streams), extracts SSH and Windows
logins, logouts, failed logins and executed commands into typed audit tables,
and tags other events with the first watchlist rule they match.  Every step is
a ``DataFrame -> DataFrame`` function built from Spark's own column
expressions, so the same code serves batch backfills and Structured Streaming.
"""

__all__ = ["schemas"]
