"""Streams: equal to batch, and restart-safe from their checkpoints."""

import os
import tempfile

from pyspark.sql import functions as F

from logsift.operators import audit, extract, ingest, processing
from logsift.operators.rules import RuleMatcher
from logsift.schemas import COMMAND_TABLE_COLUMNS, LOG_SCHEMA, LOGIN_TABLE_COLUMNS, LOGIN_TABLE_SCHEMA
from logsift.sources.tables import read_log, read_log_stream, read_rules
from logsift.streaming import jobs as streams
from tests.compare import spark_rows


def _split_log(spark, source_dir, n_parts):
    """Copy the event table into a folder as ``n_parts`` files, returned in order."""
    folder = tempfile.mkdtemp(prefix="logsift-stream-")
    log = read_log(spark, source_dir).withColumn("_part", F.abs(F.hash("event_id")) % n_parts)
    parts = []
    for i in range(n_parts):
        path = f"{folder}/part{i}"
        log.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        parts.append(path)
    return folder, parts


def _stream_dir(folder):
    path = f"{folder}/events"
    os.makedirs(path, exist_ok=True)
    return path


def _publish(part_dir, events_dir):
    for name in os.listdir(part_dir):
        if name.endswith(".parquet"):
            os.link(f"{part_dir}/{name}", f"{events_dir}/{os.path.basename(part_dir)}-{name}")


def test_alert_stream_equals_batch_and_restarts_cleanly(spark, sf001):
    folder, parts = _split_log(spark, sf001, 3)
    events = _stream_dir(folder)
    out = f"{folder}/out"
    rules = read_rules(spark, sf001)
    stream = spark.readStream.schema(LOG_SCHEMA).parquet(events)

    _publish(parts[0], events)
    streams.start_monitoring_stream(stream, rules, out, trigger=None, display=0).awaitTermination()
    first = spark.read.parquet(f"{out}/alerts").count()

    # Restart with nothing new: no rows are added.
    streams.start_monitoring_stream(stream, rules, out, trigger=None, display=0).awaitTermination()
    assert spark.read.parquet(f"{out}/alerts").count() == first

    for p in parts[1:]:
        _publish(p, events)
    streams.start_monitoring_stream(stream, rules, out, trigger=None, display=0).awaitTermination()
    got = spark.read.parquet(f"{out}/alerts").select("event_id", "line")
    want = processing.alert_lines(read_log(spark, sf001), RuleMatcher.load(rules))
    assert spark_rows(got) == spark_rows(want)


def test_audit_stream_equals_batch(spark, sf001):
    folder, parts = _split_log(spark, sf001, 2)
    events = _stream_dir(folder)
    out = f"{folder}/out"
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(events)
    for p in parts:
        _publish(p, events)
    streams.start_audit_stream_load(stream, out, trigger=None).awaitTermination()
    auth = extract.auth_events(read_log(spark, sf001))
    login = spark.read.schema(LOGIN_TABLE_SCHEMA).parquet(f"{out}/login_data").select(*LOGIN_TABLE_COLUMNS)
    assert spark_rows(login) == spark_rows(audit.login_rows(auth).select(*LOGIN_TABLE_COLUMNS))
    commands = spark.read.parquet(f"{out}/run_commands")
    rejects = spark.read.parquet(f"{out}/timestamp_rejects")
    assert commands.count() == audit.run_commands(auth).count()
    assert spark_rows(rejects.select("event_id", "kind", "timestamp")) == spark_rows(audit.timestamp_rejects(auth))


def test_batch_counts_are_per_micro_batch(spark, sf001):
    folder, parts = _split_log(spark, sf001, 3)
    events = _stream_dir(folder)
    for p in parts:
        _publish(p, events)
    out = f"{folder}/out"
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(events)
    streams.start_batch_event_count(stream, out, trigger=None).awaitTermination()
    counts = sorted(r["events"] for r in spark.read.parquet(f"{out}/counts").collect())
    sizes = sorted(spark.read.parquet(p).count() for p in parts)
    assert counts == sizes


def test_landing_rows_split_exactly(spark, sf001, odd):
    from logsift.sources.tables import read_landing

    for folder in (sf001, odd):
        landing = read_landing(spark, folder)
        valid = ingest.ingest_json_logs(landing).select("file_name", "line_no")
        rejects = ingest.landing_rejects(landing).select("file_name", "line_no")
        assert valid.count() + rejects.count() == landing.count()
        assert valid.intersect(rejects).count() == 0


def test_landing_line_rules(spark):
    # Landed lines made up for the test.
    lines = [
        "\ufeff  " + '{"event_id": 1, "headers": {"host": "h", "x": null}, "body": "caf\\u00e9"} \r',
        '{"event_id": "2", "body": "quoted id"}',
        '{"event_id": 3.0}',
        '{"event_id": 4, "headers": [["host", "h"]]}',
        '{"event_id": 5, "headers": {"n": 1}}',
        '{"event_id": 6, "body": 7}',
        '{"event_id": 7} trailing',
        '{"event_id": 8',
        '',
        'Nov 03 10:00:00 host sshd: plain text',
        '{"event_id": 9, "relay": {"name": "r"}}',
        '{"event_id": 9223372036854775808}',
        '{"event_id": -9223372036854775808, "headers": null, "body": null}',
        '{"event_id": 14, "relay": {"name": "r", "name": "s"}, "x": [{"y": 1, "y": 2}]}',
        '{"event_id": 15, "relay": {"name": "r", "name": "s"}} and more}',
        "{'event_id': 16}",
        '{"event_id": 17, "relay": NaN}',
        '{"event_id": 18, "relay": {"name": }}',
        '[{"event_id": 19}]',
    ]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    valid = {r["line_no"]: r for r in ingest.ingest_json_logs(df).collect()}
    assert sorted(valid) == [1, 11, 13, 14]
    assert valid[1]["event_id"] == 1 and valid[1]["headers"] == {"host": "h", "x": None} and valid[1]["body"] == "café"
    assert valid[11]["headers"] is None and valid[11]["body"] is None
    assert valid[13]["event_id"] == -9223372036854775808


def test_landing_files_read_with_line_numbers(spark):
    from logsift.sources.tables import read_landing_files, read_landing_files_stream

    folder = tempfile.mkdtemp(prefix="landing-")
    # Landed files made up for the test.
    with open(f"{folder}/relay-a.json", "w", encoding="utf-8", newline="") as fh:
        fh.write('{"event_id": 1, "body": "a"}\n\n{"event_id": 2, "body": "b"}\r\n{"event_id": 3\n')
    with open(f"{folder}/relay-b.json", "w", encoding="utf-8", newline="") as fh:
        fh.write('{"event_id": 4, "headers": {"host": "h"}}')
    rows = read_landing_files(spark, folder)
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in rows.collect())
    assert got == [
        ("relay-a.json", 1, '{"event_id": 1, "body": "a"}'),
        ("relay-a.json", 2, ""),
        ("relay-a.json", 3, '{"event_id": 2, "body": "b"}\r'),
        ("relay-a.json", 4, '{"event_id": 3'),
        ("relay-b.json", 1, '{"event_id": 4, "headers": {"host": "h"}}'),
    ]
    assert sorted(r["event_id"] for r in ingest.ingest_json_logs(rows).collect()) == [1, 2, 4]
    out = f"{folder}-out"
    streams.start_json_ingest(read_landing_files_stream(spark, folder), out, trigger=None).awaitTermination()
    assert sorted(r["event_id"] for r in spark.read.parquet(f"{out}/log").collect()) == [1, 2, 4]
    assert spark.read.parquet(f"{out}/rejects").count() == 2


def test_alert_stream_reports_events_per_batch(spark, sf001):
    folder, parts = _split_log(spark, sf001, 3)
    events = _stream_dir(folder)
    for p in parts:
        _publish(p, events)
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(events)
    query = streams.start_monitoring_stream(stream, read_rules(spark, sf001), f"{folder}/out", trigger=None, display=0)
    query.awaitTermination()
    received = sorted(p["observedMetrics"]["received"]["events"] for p in query.recentProgress
                      if p.get("observedMetrics"))
    assert received == sorted(spark.read.parquet(p).count() for p in parts)


def test_alert_stream_with_the_distributed_matcher(spark, sf001):
    folder, parts = _split_log(spark, sf001, 2)
    events = _stream_dir(folder)
    for p in parts:
        _publish(p, events)
    rules = read_rules(spark, sf001)
    stream = spark.readStream.schema(LOG_SCHEMA).parquet(events)
    out = f"{folder}/out"
    streams.start_monitoring_stream(stream, rules, out, trigger=None, display=0, strategy="distributed").awaitTermination()
    want = processing.alert_lines(read_log(spark, sf001), RuleMatcher.load(rules))
    assert spark_rows(spark.read.parquet(f"{out}/alerts").select("event_id", "line")) == spark_rows(want)


def test_landed_files_load_the_audit_tables_across_a_restart(spark, sf001):
    from logsift.sources.tables import read_landing

    # A login with a timestamp that can't be parsed, made up for the test.
    headers = '{"host": "h", "timestamp": "yesterday", "syslogtag": "sshd[1]:", "programname": "sshd"}'
    late = f'{{"event_id": 1, "headers": {headers}, "body": "Accepted password for bob from 10.0.0.1 port 1"}}'
    landing = read_landing(spark, sf001)
    landing = landing.unionByName(spark.createDataFrame([("made up", 1, late, None)], landing.schema))
    folder = tempfile.mkdtemp(prefix="landing-audit-")
    events, out = _stream_dir(folder), f"{folder}/out"
    for i, part in enumerate(landing.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    parts = [f"{folder}/part{i}" for i in range(3)]
    for published in (parts[:2], parts[2:]):  # the second run goes on where the first one ended
        for p in published:
            _publish(p, events)
        stream = spark.readStream.schema(landing.schema).option("maxFilesPerTrigger", 1).parquet(events)
        streams.start_landing_audit_load(stream, out, trigger=None).awaitTermination()

    log = ingest.ingest_json_logs(landing).select("event_id", "headers", F.encode("body", "UTF-8").alias("body"))
    auth = extract.auth_events(log, infer=True)
    login = spark.read.parquet(f"{out}/login_data").select(*LOGIN_TABLE_COLUMNS)
    assert spark_rows(login) == spark_rows(audit.login_rows(auth).select(*LOGIN_TABLE_COLUMNS))
    commands = spark.read.parquet(f"{out}/run_commands").select(*COMMAND_TABLE_COLUMNS)
    assert spark_rows(commands) == spark_rows(audit.run_commands(auth).select(*COMMAND_TABLE_COLUMNS))
    rejects = spark.read.parquet(f"{out}/timestamp_rejects").select("event_id", "kind", "timestamp")
    assert spark_rows(rejects) == spark_rows(audit.timestamp_rejects(auth))
    quarantine = spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no", "line")
    assert spark_rows(quarantine) == spark_rows(ingest.landing_rejects(landing))
    assert min(x.count() for x in (login, commands, rejects, quarantine)) > 0


def test_a_backlog_is_taken_in_batches_of_limited_size(spark, sf001, monkeypatch):
    from logsift.sources import tables

    folder = tempfile.mkdtemp(prefix="backlog-")
    read_log(spark, sf001).repartition(6).write.parquet(f"{folder}/syslog_events.parquet")
    monkeypatch.setattr(tables, "BATCH_BYTES", 1)
    query = streams.start_batch_event_count(tables.read_log_stream(spark, folder), f"{folder}/out", trigger=None)
    query.awaitTermination()
    counts = spark.read.parquet(f"{folder}/out/counts")
    assert counts.count() == 6 and counts.agg(F.sum("events")).first()[0] == read_log(spark, sf001).count()


def test_the_console_sink_writes_only_its_checkpoint(spark, sf001, capsys):
    out = tempfile.mkdtemp(prefix="console-")
    rows = read_log_stream(spark, sf001).select("event_id")
    streams.start_console_sink(rows, out, trigger=None, rows=3).awaitTermination()
    assert os.listdir(out) == ["_checkpoint"]
    assert len(capsys.readouterr().out.splitlines()) == 4


def test_alert_stream_with_inferred_programs_other_sensor_and_whole_bodies(spark):
    from tests.rows import SSH, log_df, rule, rules_df

    # Events and rules made up for the test.
    bare = {k: v for k, v in SSH.items() if k != "programname"}
    log = log_df(spark, [(1, SSH, "heartbeat"), (2, SSH, "heartbeat ok"), (3, bare, "sshd: Accepted password for bob")])
    rules = rules_df(spark, [rule("Monitoring", sensors=("ids",), patterns=["heartbeat", "sshd: Accepted password for bob"])])
    folder = tempfile.mkdtemp(prefix="options-")
    log.write.parquet(f"{folder}/events")
    found = {}
    for name, options in {"plain": {}, "exact": {"mode": "exact"}, "infer": {"infer": True}, "csl": {"sensor": "csl"}}.items():
        stream = spark.readStream.schema(LOG_SCHEMA).parquet(f"{folder}/events")
        options = {"sensor": "ids", **options}
        streams.start_monitoring_stream(stream, rules, f"{folder}/{name}", trigger=None, display=0, **options).awaitTermination()
        found[name] = sorted(r.event_id for r in spark.read.parquet(f"{folder}/{name}/alerts").collect())
    assert found == {"plain": [1, 2, 3], "exact": [1, 3], "infer": [1, 2], "csl": []}
