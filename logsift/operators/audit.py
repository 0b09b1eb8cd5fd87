"""Audit-table projections: auth events to login and command table rows.

Each auth event with a parsable send timestamp becomes exactly one row of
either the login table (every kind but ``ssh_command``) or the command table
(``ssh_command``).  Events whose timestamp does not parse are kept apart as
rejects.  All mappings are one projection over the auth rows: no union and
no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.timestamps import parse_send_timestamp

# Login-table mapping per kind: (message_type, keeps remote_ip, existing_user, lower-cased)
LOGIN_MAPPING = {
    "ssh_accept": ("session start", True, "Y", False),
    "ssh_logout": ("session end", False, "Y", False),
    "ssh_failure": ("failed login", True, "Y", False),
    "ssh_invalid_user": ("failed login", True, "N", False),
    "win_dc_login": ("session start", True, "Y", True),
    "win_dc_login_ws": ("session start", True, "Y", True),
    "win_ts_login": ("session start", True, "Y", True),
    "win_ts_logoff": ("session end", False, "Y", True),
    "win_dc_failure": ("failed login", True, "Y", True),
    "win_dc_failure_ws": ("failed login", True, "Y", True),
    "win_ts_failure": ("failed login", True, "Y", True),
}

# Kinds that make up each single-source template of the login table.
UNIX_SESSION_START = ("ssh_accept",)
UNIX_SESSION_END = ("ssh_logout",)
UNIX_FAILED_LOGIN = ("ssh_failure", "ssh_invalid_user")
WIN_SESSION_START = ("win_dc_login", "win_dc_login_ws", "win_ts_login")
WIN_SESSION_END = ("win_ts_logoff",)
WIN_FAILED_LOGIN = ("win_dc_failure", "win_dc_failure_ws", "win_ts_failure")


def with_send_timestamp(auth: DataFrame) -> DataFrame:
    """Add ``send_timestamp`` parsed from the timestamp header text."""
    return auth.withColumn("send_timestamp", parse_send_timestamp(F.col("timestamp")))


def send_timestamps(log: DataFrame) -> DataFrame:
    """event_id, the timestamp text and its instant, for events with the key."""
    ts = F.try_element_at(F.col("headers"), F.lit("timestamp"))
    return (
        log.where(F.coalesce(F.map_contains_key(F.col("headers"), F.lit("timestamp")), F.lit(False)))
        .select("event_id", ts.alias("timestamp"))
        .withColumn("send_timestamp", parse_send_timestamp(F.col("timestamp")))
    )


def _by_kind(mapping_index: int):
    out = None
    for kind, spec in LOGIN_MAPPING.items():
        value = F.lit(spec[mapping_index])
        out = F.when(F.col("kind") == kind, value) if out is None else out.when(F.col("kind") == kind, value)
    return out


def login_rows(auth: DataFrame, kinds=tuple(LOGIN_MAPPING), extra=()) -> DataFrame:
    """Login-table rows (with event_id) for auth rows of the given kinds.

    Windows hosts and users are lower-cased (Unicode, locale independent);
    SSH ones keep their case.  remote_ip is NULL for session ends.  ``extra``
    names columns of ``auth`` to carry along.
    """
    rows = with_send_timestamp(auth.where(F.col("kind").isin(*kinds))).where(F.col("send_timestamp").isNotNull())
    lower = _by_kind(3)
    return rows.select(
        "event_id",
        _by_kind(0).alias("message_type"),
        F.when(lower, F.lower(F.col("host"))).otherwise(F.col("host")).alias("host"),
        "send_timestamp",
        "syslogtag",
        F.when(lower, F.lower(F.col("usr"))).otherwise(F.col("usr")).alias("local_user"),
        F.when(_by_kind(1), F.col("ip")).alias("remote_ip"),
        _by_kind(2).alias("existing_user"),
        *extra,
    )


def run_commands(auth: DataFrame) -> DataFrame:
    """Command-table rows (with event_id) for ssh_command events; case kept."""
    rows = with_send_timestamp(auth.where(F.col("kind") == "ssh_command")).where(
        F.col("send_timestamp").isNotNull()
    )
    return rows.select("event_id", "command", "host", "send_timestamp", F.col("usr").alias("local_user"), "syslogtag")


def timestamp_rejects(auth: DataFrame) -> DataFrame:
    """Auth events whose timestamp text does not parse: kept out of both tables."""
    return (
        with_send_timestamp(auth)
        .where(F.col("send_timestamp").isNull())
        .select("event_id", "kind", "timestamp")
    )


def audit_split(auth: DataFrame, extra=()) -> DataFrame:
    """One row per auth event, tagged with its destination.

    ``target`` is ``login``, ``command`` or ``reject``; the login and command
    columns are filled for their own target.  Lets one pass write all three
    destinations.  ``extra`` names columns of ``auth`` to carry along.
    """
    rows = with_send_timestamp(auth)
    k = F.col("kind")
    lower = _by_kind(3)
    target = (
        F.when(F.col("send_timestamp").isNull(), F.lit("reject"))
        .when(k == "ssh_command", F.lit("command"))
        .otherwise(F.lit("login"))
    )
    return rows.select(
        "event_id",
        target.alias("target"),
        "kind",
        "timestamp",
        _by_kind(0).alias("message_type"),
        F.when(lower, F.lower(F.col("host"))).otherwise(F.col("host")).alias("host"),
        "send_timestamp",
        "syslogtag",
        F.when(lower, F.lower(F.col("usr"))).otherwise(F.col("usr")).alias("local_user"),
        F.when(_by_kind(1), F.col("ip")).alias("remote_ip"),
        _by_kind(2).alias("existing_user"),
        "command",
        *extra,
    )
