"""What the log says about each watched value: how often it was seen, where and when."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.envelope import decode_body
from logsift.operators.rules import RuleMatcher, rule_values, rules_for_sensor
from logsift.schemas import RULE_FIELDS


def indicator_sightings(log: DataFrame, rules: DataFrame, strategy: str | None = None) -> DataFrame:
    """One row per watched (field, value) of the active rules, also if never seen.

    ``rules`` counts the rules that watch for it, ``events`` the events whose body
    contains it, ``hosts`` their distinct hosts, and ``first_seen`` and ``last_seen``
    are their earliest and latest arrival.  Copies of an event count once.

    Events are counted by value and event first, then by value and host, so a value
    that most events contain is spread over all tasks until few rows are left.
    """
    watched = rule_values(rules_for_sensor(rules)).where("value <> ''")
    indicators = watched.groupBy("field", "value").agg(F.count_distinct("rule").alias("rules"))
    # Each value is searched for as a rule of its own.
    lists = [F.array("value").alias(f) if f == "patterns" else F.lit(None).cast("array<string>").alias(f) for f in RULE_FIELDS]
    single = indicators.select("value").distinct().select(F.col("value").alias("rule"), F.lit(0).alias("priority"), *lists)
    matcher = RuleMatcher.load(single, sensor=None, strategy=strategy)

    events = decode_body(log).withColumn("host", F.try_element_at("headers", F.lit("host")))
    hits = matcher.explode_matches(events, ["event_id", "host", "received_at"], "body", "value")
    once = hits.groupBy("value", "event_id").agg(F.first("host").alias("host"), F.min("received_at").alias("received_at"))
    seen = (F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))
    by_host = once.groupBy("value", "host").agg(F.count("*").alias("events"), *seen)
    by_value = by_host.groupBy("value").agg(
        F.sum("events").alias("events"), F.count("host").alias("hosts"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    zero = F.lit(0).cast("bigint")
    return indicators.join(by_value, "value", "left").select(
        "field", "value", "rules", F.coalesce("events", zero).alias("events"), F.coalesce("hosts", zero).alias("hosts"), "first_seen", "last_seen"
    )
