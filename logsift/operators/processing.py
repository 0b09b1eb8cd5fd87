"""The event-processing job: extraction first, rule tagging for the rest.

``processed_rows`` is the single narrow pass the batch and streaming jobs
share: decode, extract auth fields, tag non-auth events with their first
matching rule, and drop events that are neither.  Events are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import patterns as P
from logsift.functions.rows import keep_where
from logsift.functions.headers import has_value, render_sorted, set_entries
from logsift.operators.envelope import decode_body
from logsift.operators.extract import auth_columns
from logsift.operators.rules import RuleMatcher

PROCESSED_COLUMNS = ("event_id", "kind", "usr", "ip", "workstation", "logon_id", "command", "event")
# Derived fields written back into the header map; logon_id is not written.
ENRICHED_KEYS = ("usr", "ip", "workstation", "command", "event")


def rule_pairs(log: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """(event_id, rule) for every matching (input row, active rule) pair."""
    decoded = decode_body(log.select("event_id", "body"))
    return matcher.explode_matches(decoded, ["event_id"], "body", "rule")


def tag_first_rule(log: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """(event_id, event) with the first matching rule of each matched row."""
    decoded = decode_body(log.select("event_id", "body"))
    tagged = matcher.with_first(decoded, "body", "event")
    return keep_where(tagged, F.col("event").isNotNull()).select("event_id", "event")


def monitoring_probe(log: DataFrame, matcher: RuleMatcher, hits_only: bool = False) -> DataFrame:
    """Label each row 'Found alert' if a probe rule matches, else 'None found'.

    ``matcher`` holds the probe rules (active rules whose name contains the
    probe marker, see ``RuleMatcher.load(name_contains=...)``).
    """
    decoded = decode_body(log.select("event_id", "body"))
    tagged = matcher.with_first(decoded, "body", "_hit")
    out = tagged.select(
        "event_id",
        F.when(F.col("_hit").isNotNull(), F.lit("Found alert")).otherwise(F.lit("None found")).alias("probe"),
    )
    return out.where(F.col("probe") == "Found alert") if hits_only else out


def processed_rows(log: DataFrame, matcher: RuleMatcher, infer: bool = False,
                   keep=("event_id", "headers", "body")) -> DataFrame:
    """Auth events as they are, other events tagged with their first rule.

    Returns the ``keep`` input columns (body decoded) plus route, kind, usr,
    ip, workstation, logon_id, command and event.  Auth events are never
    rule-tagged; rows that are neither auth events nor matched are dropped.
    At most one output row per input row.  Only the ``keep`` columns travel
    past the rule matcher, which the optimizer cannot prune through.  With ``infer``
    the program headers of events that came without them are taken from the body.
    """
    needed = list(dict.fromkeys(["event_id", "headers", "body", *keep]))
    decoded = decode_body(log.select(*needed))
    if infer:
        from logsift.operators.envelope import infer_program

        decoded = infer_program(decoded).drop("inferred")
    auth = auth_columns(decoded)
    fields = ["route", "kind", "usr", "ip", "workstation", "logon_id", "command"]
    # Rule tagging is guarded by kind IS NULL, so auth rows skip the rules.
    untagged = auth.select(*keep, *fields, F.when(F.col("kind").isNull(), F.col("body")).alias("_body_for_rules"))
    tagged = matcher.with_first(untagged, "_body_for_rules", "event").drop("_body_for_rules")
    return keep_where(tagged, F.col("kind").isNotNull() | F.col("event").isNotNull())


def process_events(log: DataFrame, matcher: RuleMatcher, infer: bool = False) -> DataFrame:
    """event_id, kind, the auth fields and the rule tag of every kept row."""
    return processed_rows(log, matcher, infer, keep=("event_id",)).select(*PROCESSED_COLUMNS)


_EXPRESSIONS = {}


def _expression(name, build):
    """Build a column expression once per JVM (streams re-plan per batch)."""
    from pyspark import SparkContext

    key = (name, id(SparkContext._gateway))
    if key not in _EXPRESSIONS:
        _EXPRESSIONS[key] = build()
    return _EXPRESSIONS[key]


def enrich(rows: DataFrame) -> DataFrame:
    """Write the derived fields of processed rows back into ``headers``."""
    expr = _expression(
        "enrich", lambda: set_entries(F.col("headers"), [(k, F.col(k)) for k in ENRICHED_KEYS])
    )
    return rows.withColumn("headers", expr)


def enrich_headers(log: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """event_id and the enriched header map of every processed row."""
    return enrich(processed_rows(log, matcher, keep=("event_id", "headers"))).select("event_id", "headers")


def header_value_filter(rows: DataFrame, value: str = P.DEFAULT_ALERT_VALUE) -> DataFrame:
    """Enriched rows in which some header value equals ``value`` exactly."""
    return rows.where(has_value(F.col("headers"), value))


def filter_header_value(log: DataFrame, matcher: RuleMatcher, value: str = P.DEFAULT_ALERT_VALUE) -> DataFrame:
    """event_id, kind and event of processed rows carrying ``value``."""
    rows = processed_rows(log, matcher, keep=("event_id", "headers"))
    return header_value_filter(enrich(rows), value).select("event_id", "kind", "event")


def event_line(rows: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``line``: ``Event: header:{k=v, ...} body:...`` with sorted keys."""
    expr = _expression(
        ("line", prefix),
        lambda: F.concat(
            F.lit(prefix + "Event: header:{"),
            render_sorted(F.col("headers")),
            F.lit("} body:"),
            F.coalesce(F.col("body"), F.lit("null")),
        ),
    )
    return rows.withColumn("line", expr)


def format_events(log: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """event_id and the rendered line of every processed row."""
    return event_line(enrich(processed_rows(log, matcher))).select("event_id", "line")


def alert_lines(log: DataFrame, matcher: RuleMatcher, value: str = P.DEFAULT_ALERT_VALUE, infer: bool = False) -> DataFrame:
    """The alert stream: processed rows carrying ``value``, as 'Filtered:' lines."""
    kept = header_value_filter(enrich(processed_rows(log, matcher, infer)), value)
    return event_line(kept, prefix="Filtered:").select("event_id", "line")


def untagged_bodies(log: DataFrame) -> DataFrame:
    """event_id and body of events that are no logins or commands, program headers inferred where missing."""
    from logsift.operators.envelope import infer_program

    decoded = infer_program(decode_body(log.select("event_id", "headers", "body"))).drop("inferred")
    return keep_where(auth_columns(decoded), F.col("kind").isNull() & F.col("body").isNotNull(), ["event_id", "body"])


def sensor_rules(rules: DataFrame) -> DataFrame:
    """(sensor, priority, rule) for every sensor named in ``rules``."""
    return rules.select(F.explode(F.array_distinct("sensors")).alias("sensor"), "priority", "rule").where("sensor is not null")


def sensor_alerts(events: DataFrame, matcher: RuleMatcher, by_sensor: DataFrame) -> DataFrame:
    """For each event and sensor the first of the sensor's rules that matches: (event_id, sensor, event).

    ``matcher`` holds the rules of all sensors, so each body is searched once, however
    many sensors or copies there are.
    """
    found = matcher.explode_matches(events.select("body").distinct(), ["body"], "body", "rule").join(by_sensor, "rule")
    first = found.groupBy("body", "sensor").agg(F.min(F.struct("priority", "rule"))["rule"].alias("event"))
    return events.join(first, "body").select("event_id", "sensor", "event")


def process_events_as_written(log: DataFrame, exact_matcher: RuleMatcher) -> DataFrame:
    """No extraction; every row tagged with its first rule under equality."""
    return tag_first_rule(log, exact_matcher)


def alerts_by_rule(processed: DataFrame) -> DataFrame:
    """Number of tagged rows per rule (auth rows, with no tag, excluded).

    A grouped count with partial aggregation before the shuffle, so each
    task sends at most one row per rule; a hot rule costs no more than a
    cold one.
    """
    return (
        processed.where(F.col("event").isNotNull())
        .groupBy("event")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    )


def processed_table(log: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Rows of the processed events table (event_id, received_at, headers,
    body, kind, event), headers enriched, body decoded."""
    rows = processed_rows(log, matcher, keep=("event_id", "received_at", "headers", "body"))
    return enrich(rows).select("event_id", "received_at", "headers", "body", "kind", "event")
