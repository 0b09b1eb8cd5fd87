"""Reports over whole login sessions: how long they lasted, and signs of stolen passwords.

Rows of one account or host are handled by the hour first, so that a busy one is
spread over many tasks; only what an hour leaves open meets the other hours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import patterns as P
from logsift.functions.rows import keep_where
from logsift.functions.text import capture
from logsift.operators.audit import login_rows, run_commands
from logsift.operators.envelope import decode_body, envelope_columns
from logsift.operators.extract import AUTH_EVENT_COLUMNS, auth_columns, auth_events

IN_ORDER = ("send_timestamp", "event_id")


def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def session_logins(log: DataFrame) -> DataFrame:
    """Login-table rows of a raw log, one per event id, with ``kind`` and ``logon_id``, also of Windows logoffs."""
    fields = AUTH_EVENT_COLUMNS[4:]
    rows = auth_columns(decode_body(log.select("event_id", "headers", "body")))
    rows = keep_where(rows, F.col("kind").isNotNull(), ["event_id", "headers", "body", *fields])
    end_id = F.when(F.col("kind") == "win_ts_logoff", capture(F.col("body"), P.TS_LOGON_ID))
    rows = rows.select("event_id", *envelope_columns(), *fields, end_id.alias("end_id"))
    rows = rows.withColumn("logon_id", F.coalesce("logon_id", "end_id"))
    return login_rows(rows, extra=("kind", "logon_id")).dropDuplicates(["event_id"])


def _close(rows: DataFrame, span: Column) -> DataFrame:
    """Let each end close the latest open start of its ``session`` within a ``span`` of time.

    Starts and ends nest like brackets.  At each depth they take turns, so the next
    row at a start's depth is its end.  Pairs found in a short span stay right in a
    longer one; their ends are dropped, and their starts wait apart.
    """
    closed = F.col("end").isNotNull()
    rows = rows.withColumn("part", F.struct(closed, F.when(closed, F.col("hour")).otherwise(span)))
    turn = Window.partitionBy("session", "part").orderBy(*IN_ORDER)
    is_end = F.col("step") < 0
    rows = rows.withColumn("balance", F.sum("step").over(turn))
    lowest = F.min("balance").over(turn.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("depth", F.col("balance") - F.least(F.lit(0), lowest) + is_end.cast("int"))
    after = F.lead(F.struct("step", "event_id", "send_timestamp")).over(
        Window.partitionBy("session", "part", "depth").orderBy(*IN_ORDER)
    )
    rows = rows.withColumn("after", after).where(~is_end | (F.col("depth") == 0))
    found = F.when(~is_end & (F.col("after.step") < 0), F.col("after"))
    return rows.withColumn("end", F.coalesce("end", found)).drop("part", "balance", "depth", "after")


def session_durations(logins: DataFrame) -> DataFrame:
    """One row per session start, with the end that closed it and the seconds between, or NULLs.

    ``logins`` as from ``session_logins``.  Starts and ends belong together by host and
    logon id, or by host and user where there is no logon id; SSH and Windows never mix.
    An end without an open start is ignored.
    """
    user = F.when(F.col("logon_id").isNull(), F.col("local_user"))
    rows = logins.where(F.col("message_type") != "failed login").select(
        F.struct(F.col("kind").startswith("ssh"), "host", "logon_id", user).alias("session"),
        _hour("send_timestamp").alias("hour"),
        F.when(F.col("message_type") == "session start", 1).otherwise(-1).alias("step"),
        "event_id", "host", "local_user", "logon_id", "remote_ip", "send_timestamp",
        F.lit(None).cast("struct<step int, event_id bigint, send_timestamp timestamp>").alias("end"),
    )
    for span in (F.col("hour"), F.floor(F.col("hour") / 24), F.lit(None).cast("bigint")):
        rows = _close(rows, span)
    lasted = F.floor((F.unix_micros("end.send_timestamp") - F.unix_micros("send_timestamp")) / 1_000_000)
    return rows.where("step > 0").select(
        F.col("event_id").alias("start_event_id"), "host", "local_user", "logon_id", "remote_ip",
        F.col("send_timestamp").alias("started_at"),
        F.col("end.event_id").alias("end_event_id"),
        F.col("end.send_timestamp").alias("ended_at"),
        lasted.alias("duration_seconds"),
    )


def session_commands(log: DataFrame) -> DataFrame:
    """Command-table rows of a raw log, one per event id."""
    return run_commands(auth_events(log)).dropDuplicates(["event_id"])


def command_origins(commands: DataFrame, logins: DataFrame) -> DataFrame:
    """Each SSH command with the login session it ran in: ``start_event_id`` and ``remote_ip``, NULL if there is none.

    ``commands`` and ``logins`` as from ``session_commands`` and ``session_logins``.
    A command belongs to the latest session of its host and user that had begun and
    not ended, both instants included; of those begun at once, that with the largest
    id.

    Sessions of an account nest, as each end closes the latest open start.  So the
    session open at an instant is the last one that began at the depth of nesting
    reached there.  Depths and last starts are found by the hour and carried over
    from hour to hour, which spreads a busy account over many tasks.
    """
    sessions = session_durations(logins.where(F.col("kind").startswith("ssh")))
    account = F.struct("host", "local_user").alias("account")
    no_command = F.lit(None).cast("struct<event_id bigint, host string, local_user string, send_timestamp timestamp, command string>")
    start = F.struct("started_at", "start_event_id", "remote_ip")
    edges = F.inline(
        F.array(
            F.struct(F.col("started_at").alias("at"), F.lit(1).alias("step"), F.col("start_event_id").alias("id"), start.alias("start")),
            F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("step"), F.col("end_event_id").alias("id"), F.lit(None).alias("start")),
        )
    )
    rows = sessions.select(account, edges).where("at is not null").withColumn("asked", no_command)
    asked = F.struct("event_id", "host", "local_user", "send_timestamp", "command").alias("asked")
    none = F.lit(None).cast(rows.schema["start"].dataType).alias("start")
    rows = rows.unionByName(
        commands.select(account, F.col("send_timestamp").alias("at"), F.lit(0).alias("step"), F.col("event_id").alias("id"), none, asked)
    ).withColumn("hour", _hour("at"))

    earlier = (Window.unboundedPreceding, -1)
    hours = rows.groupBy("account", "hour").agg(F.sum("step").alias("steps"))
    before = F.sum("steps").over(Window.partitionBy("account").orderBy("hour").rowsBetween(*earlier))
    hours = hours.select("account", "hour", F.coalesce(before, F.lit(0)).alias("depth_before"))

    in_hour = Window.partitionBy("account", "hour")
    # A command meets the sessions open just before its instant, or one that begins with it.
    order = (F.col("at"), F.abs("step"), F.col("id"))
    rows = rows.withColumn("balance", F.sum("step").over(in_hour.orderBy(*order)))
    rows = rows.withColumn("begun", F.max("start").over(in_hour.orderBy("at").rangeBetween(Window.currentRow, Window.currentRow)))
    rows = rows.join(hours, ["account", "hour"]).withColumn("depth", F.col("depth_before") + F.col("balance")).where("step >= 0")
    at_depth = Window.partitionBy("account", "hour", "depth").orderBy(*order)
    rows = rows.withColumn("last", F.last("start", ignorenulls=True).over(at_depth))

    ends = rows.groupBy("account", "depth", "hour").agg(F.max("start").alias("newest"))
    by_hour = Window.partitionBy("account", "depth").orderBy("hour").rowsBetween(*earlier)
    ends = ends.select("account", "depth", "hour", F.last("newest", ignorenulls=True).over(by_hour).alias("carried"))
    found = rows.where("step = 0").join(ends, ["account", "depth", "hour"])
    session = F.coalesce("begun", F.when(F.col("depth") > 0, F.coalesce("last", "carried")))
    return found.select("asked.*", session.alias("session")).select(
        "event_id", "host", "local_user", "send_timestamp", "command", "session.start_event_id", "session.remote_ip"
    )


def failures_before_login(logins: DataFrame) -> DataFrame:
    """Logins that followed failed attempts on the same host and user since the login before.

    ``failures`` counts them, ``sources`` their distinct addresses, and ``same_source``
    says whether one came from the address of the login.
    """
    is_start = F.col("message_type") == "session start"
    rows = logins.where(F.col("message_type") != "session end").select(
        F.struct("host", "local_user").alias("account"), _hour("send_timestamp").alias("hour"),
        is_start.cast("int").alias("login"), "event_id", "host", "local_user", "remote_ip", "send_timestamp",
    )
    earlier = (Window.unboundedPreceding, -1)
    hours = rows.groupBy("account", "hour").agg(F.sum("login").alias("logins"))
    by_hour = Window.partitionBy("account").orderBy("hour").rowsBetween(*earlier)
    hours = hours.select("account", "hour", F.coalesce(F.sum("logins").over(by_hour), F.lit(0)).alias("past"))
    within = Window.partitionBy("account", "hour").orderBy(*IN_ORDER).rowsBetween(*earlier)
    rows = rows.withColumn("number", F.coalesce(F.sum("login").over(within), F.lit(0))).join(hours, ["account", "hour"])
    # A login and the failures before it have equally many logins before them.
    start = F.struct("event_id", "host", "local_user", "remote_ip", "send_timestamp")
    sources = rows.groupBy("account", (F.col("past") + F.col("number")).alias("number"), "remote_ip").agg(
        F.sum(1 - F.col("login")).alias("failures"), F.max(F.when(F.col("login") == 1, start)).alias("start")
    )
    known = F.col("remote_ip").isNotNull() & (F.col("failures") > 0)
    found = sources.groupBy("account", "number").agg(
        F.max("start").alias("start"),
        F.sum("failures").alias("failures"),
        F.count_if(known).alias("sources"),
        F.max(known & F.col("start").isNotNull()).alias("same_source"),
    )
    return found.where("start is not null and failures > 0").select("start.*", "failures", "sources", "same_source")


def new_login_sources(logins: DataFrame) -> DataFrame:
    """Logins from an address that the user had not logged in from before, but for the user's first."""
    starts = logins.where((F.col("message_type") == "session start") & F.col("remote_ip").isNotNull())
    first = starts.groupBy("local_user", "remote_ip").agg(F.min(F.struct(*IN_ORDER, "host")).alias("first"))
    rows = first.select("first.*", "local_user", "remote_ip")
    known = F.row_number().over(Window.partitionBy("local_user").orderBy(*IN_ORDER)) - 1
    return rows.withColumn("known_sources", known.cast("bigint")).where("known_sources > 0").select(
        "event_id", "host", "local_user", "remote_ip", "send_timestamp", "known_sources"
    )


def host_silences(log: DataFrame) -> DataFrame:
    """Each host's longest time between two events, and how long it has been quiet at the end of the log.

    Hosts are compared in lower case; copies of an event count once.  Of equally long
    gaps the earliest is given, and a host with one event has none.
    """
    host = F.lower(F.try_element_at("headers", F.lit("host")))
    events = log.select("event_id", host.alias("host"), F.unix_micros("received_at").alias("at"))
    latest = log.agg(F.max(F.unix_micros("received_at"))).scalar()
    events = events.where("host <> ''").dropDuplicates(["event_id"]).withColumn("hour", F.floor(F.col("at") / 3_600_000_000))

    def gap(since: Column, until: str) -> Column:
        return F.when(since.isNotNull(), F.struct((F.col(until) - since).alias("length"), (-since).alias("start")))

    within = F.lag("at").over(Window.partitionBy("host", "hour").orderBy("at"))
    hours = events.withColumn("gap", gap(within, "at")).groupBy("host", "hour").agg(
        F.count("*").alias("events"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap")
    )
    between = gap(F.lag("last").over(Window.partitionBy("host").orderBy("hour")), "first")
    hosts = hours.withColumn("before", between).groupBy("host").agg(
        F.sum("events").alias("events"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.max(F.greatest("gap", "before")).alias("gap"),
    )
    return hosts.select(
        "host",
        "events",
        F.timestamp_micros("first").alias("first_seen"),
        F.timestamp_micros("last").alias("last_seen"),
        F.timestamp_micros(-F.col("gap.start")).alias("gap_start"),
        F.floor(F.col("gap.length") / 1_000_000).alias("gap_seconds"),
        F.floor((latest - F.col("last")) / 1_000_000).alias("quiet_seconds"),
    )
