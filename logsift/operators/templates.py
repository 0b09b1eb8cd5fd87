"""Finds out what the processing drops, so that new rules and parsers can be written for it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.headers import header
from logsift.functions.rows import keep_where
from logsift.operators.envelope import decode_body
from logsift.operators.extract import auth_columns
from logsift.operators.rules import RuleMatcher

UNHANDLED_COLUMNS = ("event_id", "received_at", "host", "program", "body")


def unhandled_events(log: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Events with a body that are neither logins nor commands and that no rule tags, each once."""
    auth = auth_columns(decode_body(log.select("event_id", "received_at", "headers", "body")))
    rows = auth.select(
        "event_id", "received_at", header(F.col("headers"), "host").alias("host"), header(F.col("headers"), "programname").alias("program"),
        "body", "kind", F.when(F.col("kind").isNull(), F.col("body")).alias("searched"),
    )
    tagged = matcher.with_first(rows, "searched", "event")
    dropped = F.col("kind").isNull() & F.col("event").isNull() & F.col("body").isNotNull()
    return keep_where(tagged, dropped, UNHANDLED_COLUMNS).dropDuplicates(["event_id"])


def message_templates(events: DataFrame, percent: int = 1) -> DataFrame:
    """Group events by program and by the words that many events of the program share.

    ``events`` has the columns of ``unhandled_events`` and is read several times, so it
    should be a stored table.  A word stays in the template if at least ``percent`` in a
    hundred of the program's events have it at the same place; others become ``*``.  A
    missing program is a group of its own.  ``example`` is the body of the event with
    the least id.

    Words are counted in the tasks that read them first.  At most ``100 / percent``
    words can stay at one place, so what a program's events are joined with is small.
    """
    words = F.filter(F.split("body", "[ \t\r\n]+"), lambda w: w != "")
    sizes = events.groupBy("program").agg(F.count("*").alias("size"))
    places = events.select("program", F.posexplode(words).alias("place", "word")).groupBy("program", "place", "word").count()
    frequent = F.when(F.col("count") * 100 >= F.col("size") * percent, F.col("word"))
    same_program = F.col("p").eqNullSafe(F.col("program"))
    kept = places.join(sizes.withColumnRenamed("program", "p"), same_program).groupBy("program", "place").agg(F.collect_list(frequent).alias("words"))
    # Every place up to the last one has a row, so the list can be looked up by place.
    kept = kept.groupBy(F.col("program").alias("p")).agg(F.sort_array(F.collect_list(F.struct("place", "words")))["words"].alias("kept"))
    template = F.array_join(F.transform(words, lambda w, i: F.when(F.array_contains(F.get("kept", i), w), w).otherwise("*")), " ")
    rows = events.join(kept, same_program, "left").select("program", template.alias("template"), "event_id", "host", "received_at")

    seen = (F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"), F.min("event_id").alias("event_id"))
    by_host = rows.groupBy("program", "template", "host").agg(F.count("*").alias("events"), *seen)
    found = by_host.groupBy("program", "template").agg(
        F.sum("events").alias("events"), F.count("host").alias("hosts"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.min("event_id").alias("event_id"),
    )
    return found.join(events.select("event_id", F.col("body").alias("example")), "event_id").drop("event_id")
