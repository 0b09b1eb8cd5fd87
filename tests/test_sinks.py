"""Audit-table sinks: append by name, create when missing, database target."""

import tempfile

from logsift.operators import audit, extract
from logsift.plans import sinks
from logsift.schemas import LOGIN_TABLE_COLUMNS
from logsift.sources.tables import read_log
from tests.compare import spark_rows

DERBY = {"url": "jdbc:derby:memory:logsift_audit;create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_login_table_appends_by_name(spark, sf001):
    rows = audit.login_rows(extract.auth_events(read_log(spark, sf001)))
    target = tempfile.mkdtemp(prefix="login-table-") + "/login_data"
    # Column order of the input does not matter: columns are mapped by name.
    sinks.append_login_table(rows.select(*reversed(rows.columns)), target)
    once = sinks.read_login_table(spark, target)
    assert spark_rows(once) == spark_rows(rows.select(*LOGIN_TABLE_COLUMNS))
    sinks.append_login_table(rows, target)
    assert sinks.read_login_table(spark, target).count() == 2 * once.count()


def test_audit_tables_in_an_embedded_database(spark, sf001):
    auth = extract.auth_events(read_log(spark, sf001))
    logins = audit.login_rows(auth)
    commands = audit.run_commands(auth)
    sinks.append_login_table(logins, "login_data", jdbc=DERBY)
    sinks.append_command_table(commands, "run_commands", jdbc=DERBY)
    props = {"driver": DERBY["driver"]}
    back = spark.read.jdbc(DERBY["url"], "login_data", properties=props)
    assert sorted(c.lower() for c in back.columns) == sorted(LOGIN_TABLE_COLUMNS)
    assert back.count() == logins.count()
    assert spark.read.jdbc(DERBY["url"], "run_commands", properties=props).count() == commands.count()


def test_audit_stream_appends_to_an_embedded_database(spark, sf001):
    from logsift.sources.tables import read_log_stream
    from logsift.streaming import jobs as streams

    jdbc = {"url": "jdbc:derby:memory:logsift_stream;create=true", "driver": DERBY["driver"]}
    out = tempfile.mkdtemp(prefix="audit-jdbc-")
    streams.start_audit_stream_load(read_log_stream(spark, sf001), out, trigger=None, jdbc=jdbc).awaitTermination()
    auth = extract.auth_events(read_log(spark, sf001))
    props = {"driver": DERBY["driver"]}
    logins = spark.read.jdbc(jdbc["url"], "login_data", properties=props)
    assert logins.count() == audit.login_rows(auth).count()
    assert spark.read.jdbc(jdbc["url"], "run_commands", properties=props).count() == audit.run_commands(auth).count()
    assert spark.read.parquet(f"{out}/timestamp_rejects").count() == audit.timestamp_rejects(auth).count()
