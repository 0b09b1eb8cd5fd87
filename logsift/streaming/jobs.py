"""The streaming jobs.

Each ``start_*`` function starts a query and returns it.  The job's
transformation is the batch code applied once to the streaming DataFrame, so
a stream equals the batch job by construction and each micro-batch is planned
on the JVM without rebuilding anything in Python.  ``trigger=None`` processes
what is available and stops (backfills, tests); the default is the 400 ms
micro-batch interval of the live job.  State lives under the given
output folder: ``<out>/_checkpoint`` plus one folder per output table.
Restarting with the same folder resumes from the checkpoint without lost or
repeated rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import patterns as P
from logsift.operators.audit import audit_split
from logsift.operators.extract import auth_events
from logsift.operators.ingest import LOG_ROW_COLUMNS, REJECT_COLUMNS, landing_audit, landing_parse
from logsift.operators.processing import (
    alert_lines,
    monitoring_probe,
    process_events,
    sensor_alerts,
    sensor_rules,
    untagged_bodies,
)
from logsift.operators.rules import RuleMatcher
from logsift.plans.sinks import append_command_table, append_login_table
from logsift.schemas import COMMAND_TABLE_COLUMNS, LOGIN_TABLE_COLUMNS
from logsift.streaming.runner import (
    DEFAULT_INTERVAL,
    persisted,
    show_first,
    start_files,
    start_foreach,
    write_batch,
)


def _staged(stream: DataFrame, transform, matcher):
    """(DataFrame to stream, per-batch step) for a matcher-based job.

    Row-local matchers are applied once to the streaming DataFrame.  The
    distributed matcher joins events with their own matches, which a stream
    cannot do, so it is applied to each micro-batch as a batch DataFrame.
    """
    if getattr(matcher, "strategy", None) == "distributed":
        return stream, transform
    return transform(stream), (lambda batch: batch)


def start_monitoring_stream(log_stream: DataFrame, rules: DataFrame, out: str, trigger=DEFAULT_INTERVAL,
                            value: str = P.DEFAULT_ALERT_VALUE, display: int = 10, strategy: str | None = None,
                            sensor: str = P.DEFAULT_SENSOR, mode: str = "contains", infer: bool = False):
    """Alert lines of processed events that carry ``value``.

    ``sensor`` chooses the rules, ``mode`` whether their values may be anywhere in a
    body ("contains") or must be all of it ("exact"), and ``infer`` takes missing
    program headers from the body.

    Rules are compiled once, at start.  Each micro-batch's lines are written
    to ``<out>/alerts`` and its first ``display`` lines are printed.  The
    number of events received in each micro-batch is reported as the
    observed metric ``received`` of the query's progress, counted in the
    same pass as the processing.
    """
    matcher = RuleMatcher.load(rules, mode=mode, sensor=sensor, strategy=strategy)
    log_stream = log_stream.observe("received", F.count(F.lit(1)).alias("events"))

    lines, step = _staged(log_stream, lambda df: alert_lines(df, matcher, value, infer), matcher)

    def handle(batch, batch_id):
        batch = step(batch)
        if not display:
            write_batch(batch, f"{out}/alerts", batch_id)
            return
        with persisted(batch):
            write_batch(batch, f"{out}/alerts", batch_id)
            show_first(batch.select("line"), display, f"-- alerts, batch {batch_id}")

    return start_foreach(lines, handle, f"{out}/_checkpoint", trigger, "monitoring_stream")


def start_audit_stream_load(log_stream: DataFrame, out: str, trigger=DEFAULT_INTERVAL, jdbc: dict | None = None,
                            infer: bool = False):
    """Append login rows, command rows and timestamp rejects as events arrive.

    One extraction pass per micro-batch feeds all three outputs:
    ``<out>/login_data``, ``<out>/run_commands`` and ``<out>/timestamp_rejects``.
    The folder outputs are exactly once (each batch replaces its own folder).
    With ``jdbc`` (``url`` plus connection properties) the login and command
    rows are appended to the database tables ``login_data`` and
    ``run_commands`` instead; a batch replayed after a failure is appended
    again, so database delivery is at least once.
    """
    split = audit_split(auth_events(log_stream, infer))

    def handle(batch, batch_id):
        with persisted(batch):
            login = batch.where(F.col("target") == "login")
            command = batch.where(F.col("target") == "command")
            if jdbc is not None:
                append_login_table(login, "login_data", jdbc=jdbc)
                append_command_table(command, "run_commands", jdbc=jdbc)
            else:
                write_batch(login.select(*LOGIN_TABLE_COLUMNS), f"{out}/login_data", batch_id)
                write_batch(command.select(*COMMAND_TABLE_COLUMNS), f"{out}/run_commands", batch_id)
            write_batch(batch.where(F.col("target") == "reject").select("event_id", "kind", "timestamp"),
                        f"{out}/timestamp_rejects", batch_id)

    return start_foreach(split, handle, f"{out}/_checkpoint", trigger, "audit_stream_load")


def start_landing_audit_load(landing_stream: DataFrame, out: str, trigger=DEFAULT_INTERVAL):
    """Load the audit tables straight from landed log files.

    Lines are parsed, missing program headers inferred, and logins and commands
    extracted in one pass per micro-batch.  It feeds four outputs, each exactly once:
    ``<out>/login_data``, ``<out>/run_commands``, ``<out>/timestamp_rejects`` and, for
    lines that are no valid log record, ``<out>/quarantine``.
    """
    outputs = {
        "login": ("login_data", LOGIN_TABLE_COLUMNS),
        "command": ("run_commands", COMMAND_TABLE_COLUMNS),
        "reject": ("timestamp_rejects", ("file_name", "line_no", "event_id", "kind", "timestamp")),
        "quarantine": ("quarantine", REJECT_COLUMNS),
    }

    def handle(batch, batch_id):
        with persisted(batch):
            for target, (table, columns) in outputs.items():
                write_batch(batch.where(F.col("target") == target).select(*columns), f"{out}/{table}", batch_id)

    return start_foreach(landing_audit(landing_stream), handle, f"{out}/_checkpoint", trigger, "landing_audit_load")


def start_sensor_alert_stream(log_stream: DataFrame, rules: DataFrame, out: str, trigger=DEFAULT_INTERVAL,
                              strategy: str | None = None):
    """Alerts for all sensors at once, appended to ``<out>/alerts`` exactly once.

    Each event that is no login or command gets, for every sensor, the first of the
    sensor's rules that matches.  Rules are read once, at start.
    """
    matcher = RuleMatcher.load(rules.where("exists(sensors, x -> x is not null)"), sensor=None, strategy=strategy)
    by_sensor = sensor_rules(rules)

    def handle(batch, batch_id):
        with persisted(batch):
            write_batch(sensor_alerts(batch, matcher, by_sensor), f"{out}/alerts", batch_id)

    return start_foreach(untagged_bodies(log_stream), handle, f"{out}/_checkpoint", trigger, "sensor_alert_stream")


def start_probe_stream(log_stream: DataFrame, rules: DataFrame, out: str, trigger=DEFAULT_INTERVAL,
                       display: int = 10):
    """Events matched by an active probe rule, written and shown per batch."""
    matcher = RuleMatcher.load(rules, mode="contains", name_contains=P.DEFAULT_PROBE_RULE)

    hits, step = _staged(log_stream, lambda df: monitoring_probe(df, matcher, hits_only=True), matcher)

    def handle(batch, batch_id):
        batch = step(batch)
        if not display:
            write_batch(batch, f"{out}/probe", batch_id)
            return
        with persisted(batch):
            write_batch(batch, f"{out}/probe", batch_id)
            show_first(batch, display, f"-- probe hits, batch {batch_id}")

    return start_foreach(hits, handle, f"{out}/_checkpoint", trigger, "probe_stream")


def start_console_sink(rows_stream: DataFrame, out: str, trigger=DEFAULT_INTERVAL, rows: int = 10, step=None,
                       keep: bool = False):
    """Show the first ``rows`` records of each micro-batch on the console.

    Nothing is written but the checkpoint.  With ``keep`` the records given to the
    console also go to ``<out>/shown_from``, so that a finite run can be looked
    through.  ``step``, if given, is applied to each micro-batch first.
    """

    def handle(batch, batch_id):
        batch = step(batch) if step else batch
        if keep:
            write_batch(batch, f"{out}/shown_from", batch_id)
        show_first(batch, rows, f"-- batch {batch_id}")

    return start_foreach(rows_stream, handle, f"{out}/_checkpoint", trigger, "console_sink")


def start_batch_event_count(log_stream: DataFrame, out: str, trigger=DEFAULT_INTERVAL):
    """Events received per micro-batch (not cumulative), one row per batch."""

    def handle(batch, batch_id):
        counts = batch.agg(F.count(F.lit(1)).cast("bigint").alias("events")).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "events"
        )
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    return start_foreach(log_stream.select("event_id"), handle, f"{out}/_checkpoint", trigger, "batch_event_count")


def start_log_copy(log_stream: DataFrame, out: str, trigger=DEFAULT_INTERVAL):
    """Land the raw event stream, unchanged, in ``<out>/log`` (exactly once)."""
    return start_files(log_stream, f"{out}/log", f"{out}/_checkpoint", trigger)


def start_json_ingest(landing_stream: DataFrame, out: str, trigger=DEFAULT_INTERVAL):
    """Parse landed lines: valid rows to ``<out>/log``, the rest to quarantine."""
    parsed = landing_parse(landing_stream)

    def handle(batch, batch_id):
        with persisted(batch):
            write_batch(batch.where(F.col("valid")).select(*LOG_ROW_COLUMNS),
                        f"{out}/log", batch_id)
            write_batch(batch.where(~F.col("valid")).select(*REJECT_COLUMNS),
                        f"{out}/rejects", batch_id)

    return start_foreach(parsed, handle, f"{out}/_checkpoint", trigger, "ingest_json_logs")


def processed_stream(log_stream: DataFrame, rules: DataFrame, strategy: str | None = None):
    """The process_events rows of a stream, as (stream, per-batch step)."""
    matcher = RuleMatcher.load(rules, mode="contains", strategy=strategy)
    return _staged(log_stream, lambda df: process_events(df, matcher), matcher)


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Read back a ``batch_id=N`` partitioned output without the batch column."""
    names = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(root).select(*names)
