"""Recognise SSH and Windows authentication events and extract their fields.

``auth_columns`` adds, in one narrow pass, the columns ``route``, ``kind``,
``usr``, ``ip``, ``workstation``, ``logon_id`` and ``command`` to decoded log
rows.  Every other extraction job is a filter or projection of that pass, so
a table of all kinds costs one scan and no union.

Kinds and their captures:

=================  ===========================  ==============================
kind               selected by                  fields
=================  ===========================  ==============================
ssh_accept         leftmost marker Accepted     usr, ip (optional)
ssh_failure        marker Failed password       usr, ip (optional)
ssh_invalid_user   marker ... invalid user      usr, ip (optional)
ssh_logout         marker session closed        usr
ssh_command        route command                usr, command
win_dc_login       branch 1                     usr, ip, logon_id
win_dc_login_ws    branch 2                     usr, ip, workstation, logon_id
win_dc_failure     branch 3                     usr, ip
win_dc_failure_ws  branch 4                     usr, ip, workstation
win_ts_login       branch 5                     usr, ip, workstation, logon_id
win_ts_logoff      branch 6                     usr (cut at '$')
win_ts_failure     branch 7                     usr (cut at '$')
=================  ===========================  ==============================

A required capture that fails leaves ``kind`` NULL; no input ever raises.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import patterns as P
from logsift.functions.rows import keep_where
from logsift.functions.text import capture, contains_any
from logsift.operators.envelope import decode_body, envelope_columns, infer_program, route

SSH_KINDS = ("ssh_accept", "ssh_failure", "ssh_invalid_user", "ssh_logout")
WINDOWS_KINDS = (
    "win_dc_login",
    "win_dc_login_ws",
    "win_dc_failure",
    "win_dc_failure_ws",
    "win_ts_login",
    "win_ts_logoff",
    "win_ts_failure",
)


def _null() -> Column:
    return F.lit(None).cast("string")


def windows_branch(body: Column, test_account: str = P.DEFAULT_TEST_ACCOUNT) -> Column:
    """Number (1-7) of the first Windows branch whose body tests hold.

    The first holding branch is final even when its captures fail later.
    """
    ok = body.contains(P.WIN_LOGIN_OK)
    ko = body.contains(P.WIN_LOGIN_KO)
    blank_ws = body.contains(P.WIN_BLANK_WORKSTATION)
    has_addr = ~contains_any(body, P.WIN_NO_ADDRESS)
    not_test = ~body.contains(test_account)
    return (
        F.when(ok & blank_ws & has_addr, 1)
        .when(ok & has_addr, 2)
        .when(ko & blank_ws & has_addr & not_test, 3)
        .when(ko & has_addr & not_test, 4)
        .when(contains_any(body, P.WIN_TS_LOGIN) & has_addr, 5)
        .when(body.contains(P.WIN_TS_LOGOFF), 6)
        .when(body.contains(P.WIN_TS_FAILURE), 7)
    )


def _pick(selector: Column, cases: dict, default: Column | None = None) -> Column:
    """CASE selector WHEN key THEN value ... ELSE default."""
    default = _null() if default is None else default
    out = None
    for key, value in cases.items():
        out = F.when(selector == key, value) if out is None else out.when(selector == key, value)
    return out.otherwise(default) if out is not None else default


def auth_columns(df: DataFrame, test_account: str = P.DEFAULT_TEST_ACCOUNT) -> DataFrame:
    """Add route, kind and the typed fields to decoded log rows.

    Four narrow projections: selectors (route, SSH marker, Windows branch);
    the raw captures each selector asks for; captures with '' turned into
    NULL; then ``kind`` and the final fields.  Each regex runs at most once
    per row and only on rows whose cheap literal tests picked it.
    """
    e = _auth_expressions(test_account)
    step1 = df.select("*", e["route"].alias("route")).select("*", e["sel"].alias("_sel"))
    step2 = step1.select("*", e["u"].alias("_u"), e["i"].alias("_i"), e["w"].alias("_w"), e["c"].alias("_c"))
    # None of the user, address or workstation groups can match ''; the
    # command group can, so it stays as captured (it is used only with a user).
    step3 = step2.select(
        *[c for c in step2.columns if c not in ("_u", "_i", "_w")],
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("_u", "_i", "_w")],
    )
    step4 = step3.select("*", e["kind"].alias("kind"))
    k = F.col("kind")
    return step4.select(
        *[c for c in df.columns],
        "route",
        "kind",
        F.when(k.isNotNull(), F.col("_u")).alias("usr"),
        F.when(k.isNotNull(), F.col("_i")).alias("ip"),
        F.when(k.isNotNull(), F.col("_w")).alias("workstation"),
        e["logon_id"].alias("logon_id"),
        F.when(k.isNotNull(), F.col("_c")).alias("command"),
    )


_EXPRESSIONS = {}


def _auth_expressions(test_account: str) -> dict:
    """The extraction expressions, built once per test account and JVM.

    They are unresolved column trees (over ``body``, ``headers`` and the
    intermediate ``_sel``/``_u``/``_i``/``_w`` columns), so one set serves every
    DataFrame; building them costs thousands of calls into the JVM, which a
    streaming job would otherwise repeat for every micro-batch.
    """
    from pyspark import SparkContext

    key = (test_account, id(SparkContext._gateway))
    if key in _EXPRESSIONS:
        return _EXPRESSIONS[key]
    body = F.col("body")
    sel = F.col("_sel")

    def rx(pattern, group=1):
        return F.regexp_extract(body, pattern, group)

    e = {"route": route()}
    e["sel"] = (
        F.when(F.col("route") == "ssh", rx(P.SSH_MARKER))
        .when(F.col("route") == "command", F.lit("command"))
        .when(F.col("route") == "windows", windows_branch(body, test_account).cast("string"))
    )
    # Raw captures per selector ('' when absent): user, address, workstation, command.
    e["u"] = _pick(
        sel,
        {
            "Accepted": rx(P.SSH_ACCEPT, 2),
            "Failed password": rx(P.SSH_FAILURE, 2),
            "Failed password for invalid user": rx(P.SSH_INVALID_USER, 2),
            "session closed": rx(P.SSH_LOGOUT),
            "command": rx(P.SSH_COMMAND),
            "1": rx(P.DC_LOGIN_USR),
            "2": rx(P.DC_LOGIN_USR),
            "3": rx(P.DC_FAILURE_USR),
            "4": rx(P.DC_FAILURE_USR),
            "5": rx(P.TS_LOGIN_USR),
            "6": rx(P.TS_USR),
            "7": rx(P.TS_USR),
        },
    )
    e["i"] = _pick(
        sel,
        {
            "Accepted": rx(P.SSH_ACCEPT, 3),
            "Failed password": rx(P.SSH_FAILURE, 3),
            "Failed password for invalid user": rx(P.SSH_INVALID_USER, 3),
            "1": rx(P.DC_IP),
            "2": rx(P.DC_IP),
            "3": rx(P.DC_IP),
            "4": rx(P.DC_IP),
            "5": rx(P.TS_IP),
        },
    )
    e["w"] = _pick(sel, {"2": rx(P.DC_WORKSTATION), "4": rx(P.DC_WORKSTATION), "5": rx(P.TS_WORKSTATION)})
    e["c"] = _pick(sel, {"command": rx(P.SSH_COMMAND, 2)})
    u, i, w = F.col("_u"), F.col("_i"), F.col("_w")
    have_u = u.isNotNull()
    e["kind"] = _pick(
        sel,
        {
            "Accepted": F.when(have_u, F.lit("ssh_accept")),
            "Failed password": F.when(have_u, F.lit("ssh_failure")),
            "Failed password for invalid user": F.when(have_u, F.lit("ssh_invalid_user")),
            "session closed": F.when(have_u, F.lit("ssh_logout")),
            "command": F.when(have_u, F.lit("ssh_command")),
            "1": F.when(have_u & i.isNotNull(), F.lit("win_dc_login")),
            "2": F.when(have_u & i.isNotNull() & w.isNotNull(), F.lit("win_dc_login_ws")),
            "3": F.when(have_u & i.isNotNull(), F.lit("win_dc_failure")),
            "4": F.when(have_u & i.isNotNull() & w.isNotNull(), F.lit("win_dc_failure_ws")),
            "5": F.when(have_u & i.isNotNull() & w.isNotNull(), F.lit("win_ts_login")),
            "6": F.when(have_u, F.lit("win_ts_logoff")),
            "7": F.when(have_u, F.lit("win_ts_failure")),
        },
    )
    k = F.col("kind")
    e["logon_id"] = F.nullif(
        F.when(k.isin("win_dc_login", "win_dc_login_ws"), rx(P.DC_LOGON_ID)).when(k == "win_ts_login", rx(P.TS_LOGON_ID)),
        F.lit(""),
    )
    _EXPRESSIONS[key] = e
    return e


AUTH_EVENT_COLUMNS = (
    "event_id",
    "host",
    "timestamp",
    "syslogtag",
    "route",
    "kind",
    "usr",
    "ip",
    "workstation",
    "logon_id",
    "command",
)


def auth_rows(decoded: DataFrame, test_account: str = P.DEFAULT_TEST_ACCOUNT) -> DataFrame:
    """Decoded rows that are auth events, in the ``AUTH_EVENT_COLUMNS`` layout."""
    rows = auth_columns(decoded, test_account)
    carried = ["event_id", "headers", *AUTH_EVENT_COLUMNS[4:]]
    return keep_where(rows, F.col("kind").isNotNull(), carried).select(
        "event_id", *envelope_columns(), *AUTH_EVENT_COLUMNS[4:]
    )


def auth_events(log: DataFrame, infer: bool = False, test_account: str = P.DEFAULT_TEST_ACCOUNT) -> DataFrame:
    """Every recognised login, logout, failed login or command, with fields.

    ``log`` has the raw log schema.  With ``infer`` the program headers of
    events that arrived without them are first taken from the body.  host,
    timestamp and syslogtag are the header values, unchanged.
    """
    decoded = decode_body(log.select("event_id", "headers", "body"))
    if infer:
        decoded = infer_program(decoded).drop("inferred")
    return auth_rows(decoded, test_account)


def kind_view(auth: DataFrame, kind: str, columns) -> DataFrame:
    """Rows of one kind, with the given columns."""
    return auth.where(F.col("kind") == kind).select("event_id", *columns)


def ssh_login_events(auth: DataFrame) -> DataFrame:
    """Accepts, failures, invalid users and logouts in one table."""
    return auth.where(F.col("kind").isin(*SSH_KINDS)).select("event_id", "kind", "host", "usr", "ip")


def windows_login_events(auth: DataFrame) -> DataFrame:
    """All Windows logon, logoff and failure events in one table."""
    return auth.where(F.col("kind").isin(*WINDOWS_KINDS)).select(
        "event_id", "kind", "host", "usr", "ip", "workstation"
    )


def win_logon_id(auth: DataFrame) -> DataFrame:
    """Logon id (or NULL) of every domain-controller and terminal-server logon."""
    return auth.where(F.col("kind").isin("win_dc_login", "win_dc_login_ws", "win_ts_login")).select(
        "event_id", "kind", "logon_id"
    )


def win_dc_logoff(log: DataFrame) -> DataFrame:
    """Machine-account logoffs: terminal-server logoffs of names ending in '$'.

    The name is returned without the '$'; names with characters outside
    letters, digits, '-' and '.' are not machine accounts here.
    """
    decoded = decode_body(log.select("event_id", "headers", "body"))
    rows = keep_where(auth_columns(decoded), F.col("kind") == "win_ts_logoff")
    return rows.select(
        "event_id",
        envelope_columns()[0],
        capture(F.col("body"), P.DC_LOGOFF_USR).alias("usr"),
    ).where(F.col("usr").isNotNull())
