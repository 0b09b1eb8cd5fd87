"""Job catalogue: one function per job, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the tables ``syslog_events``, ``watch_rules`` and
``log_landing`` as Parquet.  Batch jobs return lazy DataFrames.  Jobs that
write (sinks, backfills, streams) run to completion into a fresh folder below
the cluster's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions import patterns as P
from logsift.operators import archive, audit, detect, envelope, extract, ingest, processing, reports, sessions, sightings, spread, templates
from logsift.operators.rules import RuleMatcher, rule_values as _rule_values, rules_for_sensor as _rules_for_sensor
from logsift.plans import sinks
from logsift.schemas import (
    LANDED_LOG_SCHEMA,
    LOG_SCHEMA,
    LOGIN_TABLE_SCHEMA,
    QUARANTINE_SCHEMA,
    SENSOR_ALERT_SCHEMA,
    TIMESTAMP_REJECT_SCHEMA,
)
from logsift.session import run_folder, shared_dir
from logsift.sources.tables import (
    read_landing,
    read_landing_stream,
    read_log,
    read_log_stream,
    read_rules,
    read_session_log,
)
from logsift.streaming import jobs as streams


# -- helpers -----------------------------------------------------------------


def _auth(spark, data_dir, infer=False):
    return extract.auth_events(read_log(spark, data_dir), infer=infer)


def _matcher(spark, data_dir, mode="contains", **kwargs):
    return RuleMatcher.load(read_rules(spark, data_dir), mode=mode, **kwargs)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def _read_back(spark, root, schema):
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    return streams.read_batches(spark, root, schema)


# -- sources -------------------------------------------------------------------


def log_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw event table through a checkpointed sink; return it."""
    out = run_folder(spark, "log_stream_source")
    streams.start_log_copy(read_log_stream(spark, data_dir), out, trigger=None).awaitTermination()
    return spark.read.schema(LOG_SCHEMA).parquet(f"{out}/log").select("event_id", "received_at", "headers", "body")


def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rules(spark, data_dir)


def rules_for_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rules_for_sensor(read_rules(spark, data_dir), P.DEFAULT_SENSOR)


def rule_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_values(read_rules(spark, data_dir))


# -- projections and filters ------------------------------------------------------


def decode_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.decode_body(read_log(spark, data_dir)).select("event_id", "body")


def project_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.project_envelope(read_log(spark, data_dir))


def require_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.require_metadata(read_log(spark, data_dir))


def infer_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.infer_program_view(read_log(spark, data_dir))


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.route_events(read_log(spark, data_dir))


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.keyword_filter(read_log(spark, data_dir))


def windows_noise_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.windows_noise_filter(read_log(spark, data_dir))


# -- extraction ---------------------------------------------------------------------


def auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _auth(spark, data_dir)


def auth_events_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    return _auth(spark, data_dir, infer=True)


def ssh_accept(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "ssh_accept", ["host", "usr", "ip"])


def ssh_logout(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "ssh_logout", ["host", "usr"])


def ssh_failure(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "ssh_failure", ["host", "usr", "ip"])


def ssh_invalid_user(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "ssh_invalid_user", ["host", "usr", "ip"])


def ssh_command(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "ssh_command", ["host", "usr", "command"])


def ssh_login_events(spark, data_dir):
    return extract.ssh_login_events(_auth(spark, data_dir))


def win_dc_login(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "win_dc_login", ["host", "usr", "ip"])


def win_dc_login_ws(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "win_dc_login_ws", ["host", "usr", "ip", "workstation"])


def win_dc_failure(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "win_dc_failure", ["host", "usr", "ip"])


def win_dc_failure_ws(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "win_dc_failure_ws", ["host", "usr", "ip", "workstation"])


def win_ts_login(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "win_ts_login", ["host", "usr", "ip", "workstation"])


def win_ts_logoff(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "win_ts_logoff", ["host", "usr"])


def win_ts_failure(spark, data_dir):
    return extract.kind_view(_auth(spark, data_dir), "win_ts_failure", ["host", "usr"])


def win_logon_id(spark, data_dir):
    return extract.win_logon_id(_auth(spark, data_dir))


def win_dc_logoff(spark, data_dir):
    return extract.win_dc_logoff(read_log(spark, data_dir))


def windows_login_events(spark, data_dir):
    return extract.windows_login_events(_auth(spark, data_dir))


# -- audit tables ---------------------------------------------------------------


def parse_send_timestamp(spark, data_dir):
    return audit.send_timestamps(read_log(spark, data_dir))


def _login(spark, data_dir, kinds):
    return audit.login_rows(_auth(spark, data_dir), kinds)


def unix_session_start(spark, data_dir):
    return _login(spark, data_dir, audit.UNIX_SESSION_START)


def unix_session_end(spark, data_dir):
    return _login(spark, data_dir, audit.UNIX_SESSION_END)


def unix_failed_login(spark, data_dir):
    return _login(spark, data_dir, audit.UNIX_FAILED_LOGIN)


def win_session_start(spark, data_dir):
    return _login(spark, data_dir, audit.WIN_SESSION_START)


def win_session_end(spark, data_dir):
    return _login(spark, data_dir, audit.WIN_SESSION_END)


def win_failed_login(spark, data_dir):
    return _login(spark, data_dir, audit.WIN_FAILED_LOGIN)


def login_data(spark, data_dir):
    return audit.login_rows(_auth(spark, data_dir))


def run_commands(spark, data_dir):
    return audit.run_commands(_auth(spark, data_dir))


def timestamp_rejects(spark, data_dir):
    """Load all auth events into their audit tables, those without a valid timestamp into a table of rejects; return that."""
    out = run_folder(spark, "audit_tables")
    sinks.write_apart(audit.audit_split(_auth(spark, data_dir)), "target", out)
    return _read_back(spark, f"{out}/target=reject", TIMESTAMP_REJECT_SCHEMA)


def failed_login_bursts(spark, data_dir):
    """Hosts with 10 or more failed logins in a 10-minute window."""
    return detect.failed_login_bursts(login_data(spark, data_dir))


def session_durations(spark, data_dir):
    return sessions.session_durations(sessions.session_logins(read_session_log(spark, data_dir)))


def command_origins(spark, data_dir):
    """The login session, and so the address, that each SSH command came from."""
    log = read_session_log(spark, data_dir)
    return sessions.command_origins(sessions.session_commands(log), sessions.session_logins(log))


def audit_summary(spark, data_dir):
    """Write the daily report on logins and commands; read it back."""
    out = run_folder(spark, "audit_summary")
    report = reports.audit_summary(_auth(spark, data_dir))
    report.write.parquet(out)
    return spark.read.schema(report.schema).parquet(out)


def rule_shadowing(spark, data_dir):
    """Which rules seldom tag what they match, and which rule does instead."""
    return reports.rule_shadowing(read_log(spark, data_dir), read_rules(spark, data_dir))


def indicator_sightings(spark, data_dir):
    """How often, where and when each watched value was seen."""
    return sightings.indicator_sightings(read_log(spark, data_dir), read_rules(spark, data_dir))


def intrusion_spread(spark, data_dir):
    """Every account that an intruder from a watched address may have reached."""
    logins = sessions.session_logins(read_session_log(spark, data_dir))
    return spread.intrusion_spread(logins, read_rules(spark, data_dir))


def unhandled_templates(spark, data_dir):
    """Store the events that processing drops; return their message templates."""
    out = run_folder(spark, "unhandled_events")
    events = templates.unhandled_events(read_log(spark, data_dir), _matcher(spark, data_dir))
    events.write.parquet(out)
    return templates.message_templates(spark.read.schema(events.schema).parquet(out)).select(
        "program", "template", "events", "hosts", "first_seen", "last_seen", "example"
    )


def failures_before_login(spark, data_dir):
    return sessions.failures_before_login(sessions.session_logins(read_session_log(spark, data_dir)))


def new_login_sources(spark, data_dir):
    return sessions.new_login_sources(sessions.session_logins(read_session_log(spark, data_dir)))


def host_silences(spark, data_dir):
    return sessions.host_silences(read_log(spark, data_dir))


def login_table_sink(spark, data_dir):
    """Append login rows to a (new) login table and read the table back."""
    target = f"{run_folder(spark, 'login_table')}/login_data"
    sinks.append_login_table(login_data(spark, data_dir), target)
    return sinks.read_login_table(spark, target)


def command_table_sink(spark, data_dir):
    """Append command rows to a (new) command table and read the table back."""
    target = f"{run_folder(spark, 'command_table')}/run_commands"
    sinks.append_command_table(run_commands(spark, data_dir), target)
    return sinks.read_command_table(spark, target)


# -- rules and processing -----------------------------------------------------------


def rule_match_exact(spark, data_dir):
    return processing.rule_pairs(read_log(spark, data_dir), _matcher(spark, data_dir, "exact"))


def rule_match_contains(spark, data_dir):
    return processing.rule_pairs(read_log(spark, data_dir), _matcher(spark, data_dir, "contains"))


def tag_first_rule(spark, data_dir):
    return processing.tag_first_rule(read_log(spark, data_dir), _matcher(spark, data_dir, "contains"))


def monitoring_probe(spark, data_dir):
    matcher = _matcher(spark, data_dir, "contains", name_contains=P.DEFAULT_PROBE_RULE)
    return processing.monitoring_probe(read_log(spark, data_dir), matcher)


def process_events(spark, data_dir):
    return processing.process_events(read_log(spark, data_dir), _matcher(spark, data_dir))


def process_events_as_written(spark, data_dir):
    return processing.process_events_as_written(read_log(spark, data_dir), _matcher(spark, data_dir, "exact"))


def enrich_headers(spark, data_dir):
    return processing.enrich_headers(read_log(spark, data_dir), _matcher(spark, data_dir))


def filter_header_value(spark, data_dir):
    return processing.filter_header_value(read_log(spark, data_dir), _matcher(spark, data_dir))


def format_events(spark, data_dir):
    return processing.format_events(read_log(spark, data_dir), _matcher(spark, data_dir))


def alerts_by_rule(spark, data_dir):
    return processing.alerts_by_rule(process_events(spark, data_dir))


def rebalance_events(spark, data_dir, n: int = 3):
    """The event table spread round-robin over ``n`` partitions."""
    return read_log(spark, data_dir).repartition(n)


def processed_backfill(spark, data_dir):
    """Rebuild the processed events table from the whole history; read it back.

    The table has one place below the shared folder, and each run replaces it.
    """
    target = f"{shared_dir(spark)}/logsift/processed_events"
    table = processing.processed_table(read_log(spark, data_dir), _matcher(spark, data_dir))
    sinks.write_processed_table(table, target)
    return spark.read.schema(table.schema).parquet(target).select(table.columns)


# -- landing ------------------------------------------------------------------------


def event_archive(spark, data_dir):
    """Build the archive of live and landed events, a folder per day; read it back."""
    target = run_folder(spark, "event_archive")
    table = archive.event_archive(read_log(spark, data_dir), read_landing(spark, data_dir))
    table.write.partitionBy("day").parquet(target)
    return spark.read.schema(table.schema).parquet(target).select(table.columns)


def _land(spark, data_dir):
    """Write landed lines to a log table and a quarantine table, in one pass; return their folder."""
    out = run_folder(spark, "landed")
    rows = ingest.landing_parse(read_landing(spark, data_dir))
    sinks.write_apart(rows.select(*ingest.LOG_ROW_COLUMNS, F.when(~F.col("valid"), F.col("line")).alias("line"), "valid"), "valid", out)
    return out


def ingest_json_logs(spark, data_dir):
    """Land the JSON log lines; return the log table."""
    return _read_back(spark, f"{_land(spark, data_dir)}/valid=true", LANDED_LOG_SCHEMA)


def landing_rejects(spark, data_dir):
    """Land the JSON log lines; return the quarantine table."""
    return _read_back(spark, f"{_land(spark, data_dir)}/valid=false", QUARANTINE_SCHEMA)


def ingest_json_logs_stream(spark, data_dir):
    """The landing table ingested as a stream; returns the valid rows."""
    out = run_folder(spark, "ingest_json_logs")
    streams.start_json_ingest(read_landing_stream(spark, data_dir), out, trigger=None).awaitTermination()
    return _read_back(spark, f"{out}/log", LANDED_LOG_SCHEMA)


def landing_audit_load(spark, data_dir):
    """Load the audit tables from the landed files, as a stream; return the login table."""
    out = run_folder(spark, "landing_audit_load")
    streams.start_landing_audit_load(read_landing_stream(spark, data_dir), out, trigger=None).awaitTermination()
    return _read_back(spark, f"{out}/login_data", LOGIN_TABLE_SCHEMA)


# -- streams --------------------------------------------------------------------------


def monitoring_stream(spark, data_dir):
    """Run the alert stream over the whole table; return the alert lines."""
    out = run_folder(spark, "monitoring_stream")
    q = streams.start_monitoring_stream(read_log_stream(spark, data_dir), read_rules(spark, data_dir), out, trigger=None)
    q.awaitTermination()
    schema = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("line", T.StringType())])
    return _read_back(spark, f"{out}/alerts", schema)


def sensor_alert_stream(spark, data_dir):
    """Run the alert stream of all sensors over the whole table; return the alerts."""
    out = run_folder(spark, "sensor_alert_stream")
    streams.start_sensor_alert_stream(read_log_stream(spark, data_dir), read_rules(spark, data_dir), out, trigger=None).awaitTermination()
    return _read_back(spark, f"{out}/alerts", SENSOR_ALERT_SCHEMA)


def audit_stream_load(spark, data_dir):
    """Load the audit tables from the event stream; return the login table."""
    out = run_folder(spark, "audit_stream_load")
    streams.start_audit_stream_load(read_log_stream(spark, data_dir), out, trigger=None).awaitTermination()
    return _read_back(spark, f"{out}/login_data", LOGIN_TABLE_SCHEMA)


def probe_stream(spark, data_dir):
    out = run_folder(spark, "probe_stream")
    q = streams.start_probe_stream(read_log_stream(spark, data_dir), read_rules(spark, data_dir), out, trigger=None)
    q.awaitTermination()
    schema = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("probe", T.StringType())])
    return _read_back(spark, f"{out}/probe", schema)


def console_sink(spark, data_dir):
    """Show processed events per micro-batch; return the rows given to the console."""
    out = run_folder(spark, "console_sink")
    rows, step = streams.processed_stream(read_log_stream(spark, data_dir), read_rules(spark, data_dir))
    streams.start_console_sink(rows, out, trigger=None, step=step, keep=True).awaitTermination()
    schema = T.StructType(
        [T.StructField("event_id", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in processing.PROCESSED_COLUMNS[1:]]
    )
    return _read_back(spark, f"{out}/shown_from", schema)


def batch_event_count(spark, data_dir):
    """Events per micro-batch, one file per batch; returns (batch_id, events)."""
    out = run_folder(spark, "batch_event_count")
    stream = read_log_stream(spark, data_dir, max_files_per_trigger=1)
    streams.start_batch_event_count(stream, out, trigger=None).awaitTermination()
    schema = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("events", T.LongType())])
    return _read_back(spark, f"{out}/counts", schema)



