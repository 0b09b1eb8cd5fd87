"""One archive of all events, whichever way they came in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.headers import header
from logsift.functions.timestamps import parse_send_timestamp
from logsift.operators.envelope import decode_body
from logsift.operators.ingest import landing_parse

ARCHIVE_COLUMNS = ("event_id", "day", "event_time", "origin", "headers", "body")


def event_archive(log: DataFrame, landing: DataFrame) -> DataFrame:
    """Every event id of the live log or the landed files once, with its day (UTC).

    A live event comes before a landed one, and of several landed lines the first by
    file name and line number counts.  ``event_time`` is when the event was sent or,
    where the header doesn't tell, when it arrived.
    """
    live = decode_body(log).select(
        "event_id", F.struct(F.lit(0).alias("landed"), F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_no")).alias("place"),
        "headers", "body", F.col("received_at").alias("arrived"),
    )
    landed = landing_parse(landing).where("valid").select(
        "event_id", F.struct(F.lit(1).alias("landed"), "file_name", "line_no").alias("place"), "headers", "body", F.col("file_modified").alias("arrived"),
    )
    first = live.union(landed).groupBy("event_id").agg(F.min_by(F.struct("place", "headers", "body", "arrived"), "place").alias("e"))
    sent = parse_send_timestamp(header(F.col("headers"), "timestamp"))
    events = first.select("event_id", "e.*").withColumn("event_time", F.coalesce(sent, "arrived"))
    origin = F.when(F.col("place.landed") == 0, F.lit("live")).otherwise(F.lit("landed"))
    return events.withColumn("origin", origin).withColumn("day", F.to_date("event_time")).select(*ARCHIVE_COLUMNS)
