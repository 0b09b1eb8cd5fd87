"""Detections over the login audit rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BURST_WINDOW = "10 minutes"
DEFAULT_BURST_ATTEMPTS = 10


def failed_login_bursts(login: DataFrame, window: str = DEFAULT_BURST_WINDOW,
                        min_attempts: int = DEFAULT_BURST_ATTEMPTS) -> DataFrame:
    """Hosts that received at least ``min_attempts`` failed logins in a window.

    ``login`` has the login-table columns and ``event_id``; an event delivered
    twice is one attempt.  Failed logins are counted per target host and fixed
    window of the send time, so a burst across a boundary can be missed, with the
    number of distinct source addresses and of distinct user names tried, so
    a brute force spread over many addresses still shows.  The attacked host
    can carry a large share of all rows: the count combines partially before
    the shuffle, and the distinct counts are first deduplicated per (host,
    window, value), which spreads a hot host over many tasks; no task
    receives a hot group whole.  On a stream, add
    ``withWatermark("send_timestamp", ...)`` to ``login`` first so that each
    window is emitted once it is closed.
    """
    failed = login.where(F.col("message_type") == "failed login")
    return (
        failed.groupBy("host", F.window("send_timestamp", window).alias("w"))
        .agg(
            F.countDistinct("event_id").cast("bigint").alias("attempts"),
            F.countDistinct("remote_ip").cast("bigint").alias("sources"),
            F.countDistinct("local_user").cast("bigint").alias("users"),
        )
        .where(F.col("attempts") >= min_attempts)
        .select(
            "host",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "attempts",
            "sources",
            "users",
        )
    )
