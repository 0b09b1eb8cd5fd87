"""Declared schemas of every table the library reads or writes.

Nothing is inferred: sources are read with these schemas so that a malformed
file fails loudly instead of silently changing a column type.
"""

from pyspark.sql import types as T

_S = T.StringType()
_STR_LIST = T.ArrayType(_S)

# Raw syslog events as a relay delivers them.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("headers", T.MapType(_S, _S)),
        T.StructField("body", T.BinaryType()),
    ]
)

# The five watch fields a rule may carry; only these take part in matching.
RULE_FIELDS = ("ips", "domains", "accounts", "programs", "patterns")

# Watchlist rules.  A NULL list means the field is absent.
RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule", _S),
        T.StructField("priority", T.IntegerType()),
        T.StructField("sensors", _STR_LIST),
    ]
    + [T.StructField(name, _STR_LIST) for name in RULE_FIELDS]
)

# Lines of JSON log files dropped by relays, one row per line.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", _S),
        T.StructField("file_modified", T.TimestampType()),
    ]
)

# Login audit table, in the table's column order.
LOGIN_TABLE_COLUMNS = (
    "message_type",
    "host",
    "send_timestamp",
    "syslogtag",
    "local_user",
    "remote_ip",
    "existing_user",
)
LOGIN_TABLE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.TimestampType() if name == "send_timestamp" else _S)
        for name in LOGIN_TABLE_COLUMNS
    ]
)

# Command audit table, in the table's column order.
COMMAND_TABLE_COLUMNS = ("command", "host", "send_timestamp", "local_user", "syslogtag")
COMMAND_TABLE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.TimestampType() if name == "send_timestamp" else _S)
        for name in COMMAND_TABLE_COLUMNS
    ]
)

# Valid records of landed files, and landed lines that are none.
LANDED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("headers", T.MapType(_S, _S)),
        T.StructField("body", _S),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("file_name", _S), T.StructField("line_no", T.LongType()), T.StructField("line", _S)]
)

# Recognised logins and commands whose send timestamp can't be parsed.
TIMESTAMP_REJECT_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("kind", _S), T.StructField("timestamp", _S)]
)

# The rule that tags an event for a sensor.
SENSOR_ALERT_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("sensor", _S), T.StructField("event", _S)]
)
