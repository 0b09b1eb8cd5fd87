"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``*_SQL`` constant is a single query over the tables ``syslog_events``,
``watch_rules`` and ``log_landing`` registered as views.  They serve as
cross-engine checks of the Spark jobs in the test suite: the SQL is written
from the job definitions, not from the Spark code (for example, the SSH event
kind is found from the positions of the marker phrases instead of a regex
alternation).  They are plain, single-machine SQL, meant for small test
tables only.
"""

# Hex form of one well-formed UTF-8 sequence (upper-case hex digits).
_UTF8_SEQ = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}"
    "|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F]){2}"
    "|F4[89][0-9A-F](?:[89AB][0-9A-F]){2}"
)

# Log rows with a row id and the body decoded, bad bytes as U+FFFD (EF BF BD).
LOG_CTE = rf"""
log AS (
  SELECT row_number() OVER () AS rid, event_id, received_at, headers,
    CASE WHEN body IS NULL THEN NULL
         WHEN try(decode(body)) IS NOT NULL THEN try(decode(body))
         ELSE decode(unhex(array_to_string(list_transform(
                string_split(rtrim(regexp_replace(hex(body), '({_UTF8_SEQ}|[0-9A-F]{{2}})', '\1 ', 'g')), ' '),
                lambda t: CASE WHEN regexp_full_match(t, '{_UTF8_SEQ}') THEN t ELSE 'EFBFBD' END), '')))
    END AS body
  FROM syslog_events
)"""

# Auth events: route, kind and fields, one row per recognised log row.
AUTH_CTE = LOG_CTE + r""",
a0 AS (
  SELECT *, headers['host'] AS host, headers['timestamp'] AS "timestamp", headers['syslogtag'] AS syslogtag,
    CASE WHEN NOT coalesce(map_contains(headers, 'host') AND map_contains(headers, 'timestamp')
                           AND map_contains(headers, 'syslogtag'), false) THEN NULL
         WHEN list_contains(map_values(headers), 'NT') THEN 'windows'
         WHEN list_contains(map_values(headers), 'sshd')
              AND coalesce(contains(body, 'attempting to execute command'), false) THEN 'command'
         WHEN list_contains(map_values(headers), 'sshd') THEN 'ssh' END AS route
  FROM log
),
a1 AS (
  SELECT *,
    nullif(instr(body, 'Accepted'), 0) AS p_acc,
    nullif(instr(body, 'session closed'), 0) AS p_close,
    nullif(instr(body, 'Failed password'), 0) AS p_fail,
    nullif(instr(body, 'Failed password for invalid user'), 0) AS p_inv
  FROM a0
),
a2 AS (
  SELECT *,
    CASE
      WHEN route = 'command' THEN 'command'
      WHEN route = 'ssh' THEN
        CASE least(p_acc, p_close, p_fail)
          WHEN p_fail THEN CASE WHEN p_inv = p_fail THEN 'invalid' ELSE 'failure' END
          WHEN p_acc THEN 'accept'
          WHEN p_close THEN 'logout' END
      WHEN route = 'windows' THEN
        CASE
          WHEN contains(body, 'Source Network Address:-') OR contains(body, 'Source Network Address: -') THEN
            CASE WHEN contains(body, 'User Logoff') THEN '6' WHEN contains(body, 'Logon Failure') THEN '7' END
          WHEN contains(body, 'An account was successfully logged on') THEN
            CASE WHEN contains(body, 'Network Information: Workstation Name: ') THEN '1' ELSE '2' END
          WHEN contains(body, 'An account failed to log on') AND NOT contains(body, 'sambatestCS') THEN
            CASE WHEN contains(body, 'Network Information: Workstation Name: ') THEN '3' ELSE '4' END
          WHEN contains(body, 'Successful Logon') OR contains(body, 'Successful Network Logon') THEN '5'
          WHEN contains(body, 'User Logoff') THEN '6'
          WHEN contains(body, 'Logon Failure') THEN '7' END
    END AS sel
  FROM a1
),
a3 AS (
  SELECT *,
    nullif(CASE sel
      WHEN 'accept' THEN regexp_extract(body, 'Accepted (\S+) for (\S+)(?: from (\S+))?', 2)
      WHEN 'failure' THEN regexp_extract(body, 'Failed (\S+) for (\S+)(?: from (\S+))?', 2)
      WHEN 'invalid' THEN regexp_extract(body, 'Failed (\S+) for invalid user (\S+)(?: from (\S+))?', 2)
      WHEN 'logout' THEN regexp_extract(body, 'session closed for user (\S+)', 1)
      WHEN 'command' THEN regexp_extract(body, 'User (\S+) attempting to execute command (.*) on command line\z', 1)
      WHEN '1' THEN regexp_extract(body, 'New Logon.*Account Name:([a-zA-Z0-9][^\s$]+)', 1)
      WHEN '2' THEN regexp_extract(body, 'New Logon.*Account Name:([a-zA-Z0-9][^\s$]+)', 1)
      WHEN '3' THEN regexp_extract(body, 'Account For Which Logon Failed:.*Account Name:(\S+)', 1)
      WHEN '4' THEN regexp_extract(body, 'Account For Which Logon Failed:.*Account Name:(\S+)', 1)
      WHEN '5' THEN regexp_extract(body, 'Successful\s+\S*\s*Logon:\s*User Name:(\S+)', 1)
      ELSE regexp_extract(body, 'User Name:([^\s$]+)', 1) END, '') AS u,
    nullif(CASE sel
      WHEN 'accept' THEN regexp_extract(body, 'Accepted (\S+) for (\S+)(?: from (\S+))?', 3)
      WHEN 'failure' THEN regexp_extract(body, 'Failed (\S+) for (\S+)(?: from (\S+))?', 3)
      WHEN 'invalid' THEN regexp_extract(body, 'Failed (\S+) for invalid user (\S+)(?: from (\S+))?', 3)
      WHEN '5' THEN regexp_extract(body, 'Source Network Address:(\S+)', 1)
      WHEN '1' THEN regexp_extract(body, 'Source Network Address:\s?(\d+\.\d+\.\d+\.\d+)', 1)
      WHEN '2' THEN regexp_extract(body, 'Source Network Address:\s?(\d+\.\d+\.\d+\.\d+)', 1)
      WHEN '3' THEN regexp_extract(body, 'Source Network Address:\s?(\d+\.\d+\.\d+\.\d+)', 1)
      WHEN '4' THEN regexp_extract(body, 'Source Network Address:\s?(\d+\.\d+\.\d+\.\d+)', 1) END, '') AS i,
    nullif(CASE sel
      WHEN '2' THEN regexp_extract(body, 'Network Information: Workstation Name:(\S+)', 1)
      WHEN '4' THEN regexp_extract(body, 'Network Information: Workstation Name:(\S+)', 1)
      WHEN '5' THEN regexp_extract(body, 'Workstation Name:(\S+)', 1) END, '') AS w,
    CASE WHEN sel = 'command'
         THEN regexp_extract(body, 'User (\S+) attempting to execute command (.*) on command line\z', 2) END AS c
  FROM a2 WHERE sel IS NOT NULL
),
a4 AS (
  SELECT *,
    CASE
      WHEN u IS NULL THEN NULL
      WHEN sel = 'accept' THEN 'ssh_accept'
      WHEN sel = 'failure' THEN 'ssh_failure'
      WHEN sel = 'invalid' THEN 'ssh_invalid_user'
      WHEN sel = 'logout' THEN 'ssh_logout'
      WHEN sel = 'command' THEN 'ssh_command'
      WHEN sel = '6' THEN 'win_ts_logoff'
      WHEN sel = '7' THEN 'win_ts_failure'
      WHEN i IS NULL THEN NULL
      WHEN sel = '1' THEN 'win_dc_login'
      WHEN sel = '3' THEN 'win_dc_failure'
      WHEN w IS NULL THEN NULL
      WHEN sel = '2' THEN 'win_dc_login_ws'
      WHEN sel = '4' THEN 'win_dc_failure_ws'
      WHEN sel = '5' THEN 'win_ts_login' END AS kind
  FROM a3
),
auth AS (
  SELECT rid, event_id, host, "timestamp", syslogtag, route, kind, u AS usr, i AS ip, w AS workstation,
    nullif(CASE WHEN kind IN ('win_dc_login', 'win_dc_login_ws')
                THEN regexp_extract(body, 'New Logon:.*Logon ID:(0x[0-9a-fA-F]+)', 1)
                WHEN kind = 'win_ts_login' THEN regexp_extract(body, 'Logon ID:\(0x0,([^)]+)\)', 1) END, '') AS logon_id,
    c AS command, headers, body, received_at
  FROM a4 WHERE kind IS NOT NULL
),
auth_ts AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp",
           '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)')
         THEN try_cast(regexp_replace("timestamp", '\.(\d{1,6})\d*', '.\1') AS TIMESTAMPTZ) END AS send_timestamp
  FROM auth
),
login AS (
  SELECT event_id,
    CASE WHEN kind IN ('ssh_accept', 'win_dc_login', 'win_dc_login_ws', 'win_ts_login') THEN 'session start'
         WHEN kind IN ('ssh_logout', 'win_ts_logoff') THEN 'session end'
         ELSE 'failed login' END AS message_type,
    CASE WHEN kind LIKE 'win%' THEN lower(host) ELSE host END AS host,
    send_timestamp, syslogtag,
    CASE WHEN kind LIKE 'win%' THEN lower(usr) ELSE usr END AS local_user,
    CASE WHEN kind IN ('ssh_logout', 'win_ts_logoff') THEN NULL ELSE ip END AS remote_ip,
    CASE WHEN kind = 'ssh_invalid_user' THEN 'N' ELSE 'Y' END AS existing_user,
    kind
  FROM auth_ts WHERE kind <> 'ssh_command' AND send_timestamp IS NOT NULL
)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip() + "\n"


# -- projections and filters ---------------------------------------------------

DECODE_BODY_SQL = _with(LOG_CTE, "SELECT event_id, body FROM log")

PROJECT_ENVELOPE_SQL = """
SELECT event_id, headers['host'] AS host, headers['timestamp'] AS "timestamp", headers['syslogtag'] AS syslogtag
FROM syslog_events
"""

REQUIRE_METADATA_SQL = """
SELECT event_id FROM syslog_events
WHERE map_contains(headers, 'host') AND map_contains(headers, 'timestamp') AND map_contains(headers, 'syslogtag')
"""

ROUTE_EVENTS_SQL = _with(AUTH_CTE, "SELECT event_id, route FROM a0 WHERE route IS NOT NULL")

KEYWORD_FILTER_SQL = _with(LOG_CTE, "SELECT event_id, body FROM log WHERE contains(body, 'google')")

WINDOWS_NOISE_FILTER_SQL = _with(
    LOG_CTE,
    """
SELECT event_id,
  NOT (contains(body, 'Source Network Address:-') OR contains(body, 'Source Network Address: -')) AS has_addr,
  NOT contains(body, 'sambatestCS') AS not_test
FROM log WHERE body IS NOT NULL""",
)

INFER_PROGRAM_SQL = _with(
    LOG_CTE,
    r"""
SELECT event_id,
  CASE WHEN inferred THEN prog ELSE headers['programname'] END AS programname,
  CASE WHEN inferred THEN prog ELSE headers['syslogtag'] END AS syslogtag,
  inferred
FROM (
  SELECT *, coalesce(headers IS NOT NULL AND body IS NOT NULL AND NOT map_contains(headers, 'programname')
                     AND regexp_matches(body, '(\S*):'), false) AS inferred,
         regexp_extract(body, '(\S*):', 1) AS prog
  FROM log)""",
)

# -- extraction -----------------------------------------------------------------

# Log rows whose program headers were inferred from the body first.
_INFERRED_LOG = r""",
log_inferred AS (
  SELECT rid, event_id, received_at, body,
    CASE WHEN headers IS NOT NULL AND body IS NOT NULL AND NOT map_contains(headers, 'programname')
              AND regexp_matches(body, '(\S*):')
         THEN map_concat(map_from_entries(list_filter(map_entries(headers),
                lambda e: e.key NOT IN ('programname', 'syslogtag'))),
              MAP {'programname': regexp_extract(body, '(\S*):', 1), 'syslogtag': regexp_extract(body, '(\S*):', 1)})
         ELSE headers END AS headers
  FROM log
)"""
INFERRED_AUTH_CTE = AUTH_CTE.replace(LOG_CTE, LOG_CTE + _INFERRED_LOG, 1).replace(
    "FROM log\n),\na1 AS", "FROM log_inferred\n),\na1 AS", 1
)

AUTH_EVENTS_SQL = _with(
    AUTH_CTE,
    'SELECT event_id, host, "timestamp", syslogtag, route, kind, usr, ip, workstation, logon_id, command FROM auth',
)


AUTH_EVENTS_INFERRED_SQL = _with(
    INFERRED_AUTH_CTE,
    'SELECT event_id, host, "timestamp", syslogtag, route, kind, usr, ip, workstation, logon_id, command FROM auth',
)


def _kind_sql(kind: str, columns: str) -> str:
    return _with(AUTH_CTE, f"SELECT event_id, {columns} FROM auth WHERE kind = '{kind}'")


SSH_ACCEPT_SQL = _kind_sql("ssh_accept", "host, usr, ip")
SSH_LOGOUT_SQL = _kind_sql("ssh_logout", "host, usr")
SSH_FAILURE_SQL = _kind_sql("ssh_failure", "host, usr, ip")
SSH_INVALID_USER_SQL = _kind_sql("ssh_invalid_user", "host, usr, ip")
SSH_COMMAND_SQL = _kind_sql("ssh_command", "host, usr, command")
WIN_DC_LOGIN_SQL = _kind_sql("win_dc_login", "host, usr, ip")
WIN_DC_LOGIN_WS_SQL = _kind_sql("win_dc_login_ws", "host, usr, ip, workstation")
WIN_DC_FAILURE_SQL = _kind_sql("win_dc_failure", "host, usr, ip")
WIN_DC_FAILURE_WS_SQL = _kind_sql("win_dc_failure_ws", "host, usr, ip, workstation")
WIN_TS_LOGIN_SQL = _kind_sql("win_ts_login", "host, usr, ip, workstation")
WIN_TS_LOGOFF_SQL = _kind_sql("win_ts_logoff", "host, usr")
WIN_TS_FAILURE_SQL = _kind_sql("win_ts_failure", "host, usr")

SSH_LOGIN_EVENTS_SQL = _with(
    AUTH_CTE, "SELECT event_id, kind, host, usr, ip FROM auth WHERE kind LIKE 'ssh%' AND kind <> 'ssh_command'"
)
WINDOWS_LOGIN_EVENTS_SQL = _with(
    AUTH_CTE, "SELECT event_id, kind, host, usr, ip, workstation FROM auth WHERE kind LIKE 'win%'"
)
WIN_LOGON_ID_SQL = _with(
    AUTH_CTE,
    "SELECT event_id, kind, logon_id FROM auth WHERE kind IN ('win_dc_login', 'win_dc_login_ws', 'win_ts_login')",
)
WIN_DC_LOGOFF_SQL = _with(
    AUTH_CTE,
    r"""
SELECT event_id, host, regexp_extract(body, 'User Logoff:\s*User Name:([-.a-zA-Z0-9]+)\$', 1) AS usr
FROM auth WHERE kind = 'win_ts_logoff' AND regexp_matches(body, 'User Logoff:\s*User Name:([-.a-zA-Z0-9]+)\$')""",
)

# -- audit tables -------------------------------------------------------------------

PARSE_SEND_TIMESTAMP_SQL = r"""
SELECT event_id, headers['timestamp'] AS "timestamp",
  CASE WHEN regexp_full_match(headers['timestamp'],
         '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)')
       THEN try_cast(regexp_replace(headers['timestamp'], '\.(\d{1,6})\d*', '.\1') AS TIMESTAMPTZ) END AS send_timestamp
FROM syslog_events WHERE map_contains(headers, 'timestamp')
"""

_LOGIN_COLUMNS = "event_id, message_type, host, send_timestamp, syslogtag, local_user, remote_ip, existing_user"


def _login_sql(kinds: str) -> str:
    return _with(AUTH_CTE, f"SELECT {_LOGIN_COLUMNS} FROM login WHERE kind IN ({kinds})")


UNIX_SESSION_START_SQL = _login_sql("'ssh_accept'")
UNIX_SESSION_END_SQL = _login_sql("'ssh_logout'")
UNIX_FAILED_LOGIN_SQL = _login_sql("'ssh_failure', 'ssh_invalid_user'")
WIN_SESSION_START_SQL = _login_sql("'win_dc_login', 'win_dc_login_ws', 'win_ts_login'")
WIN_SESSION_END_SQL = _login_sql("'win_ts_logoff'")
WIN_FAILED_LOGIN_SQL = _login_sql("'win_dc_failure', 'win_dc_failure_ws', 'win_ts_failure'")
LOGIN_DATA_SQL = _with(AUTH_CTE, f"SELECT {_LOGIN_COLUMNS} FROM login")
LOGIN_TABLE_SQL = _with(
    AUTH_CTE, "SELECT message_type, host, send_timestamp, syslogtag, local_user, remote_ip, existing_user FROM login"
)
FAILED_LOGIN_BURSTS_SQL = _with(
    AUTH_CTE,
    """
SELECT host, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
  CAST(count(DISTINCT event_id) AS BIGINT) AS attempts, CAST(count(DISTINCT remote_ip) AS BIGINT) AS sources,
  CAST(count(DISTINCT local_user) AS BIGINT) AS users
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, send_timestamp) AS window_start FROM login
      WHERE message_type = 'failed login')
GROUP BY host, window_start HAVING count(DISTINCT event_id) >= 10""",
)
# One login row per event of the session log.
SESSION_LOGIN_CTE = AUTH_CTE.replace("FROM syslog_events", "FROM session_log") + """,
one AS (SELECT * FROM login QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_type) = 1),
starts AS (SELECT *, lag((send_timestamp, event_id)) OVER (PARTITION BY host, local_user ORDER BY send_timestamp, event_id) AS earlier
           FROM one WHERE message_type = 'session start')"""
FAILURES_BEFORE_LOGIN_SQL = _with(
    SESSION_LOGIN_CTE,
    """
SELECT s.event_id, s.host, s.local_user, s.remote_ip, s.send_timestamp, count(*) AS failures,
  count(DISTINCT f.remote_ip) AS sources, coalesce(bool_or(f.remote_ip = s.remote_ip), false) AS same_source
FROM starts s JOIN one f ON f.message_type = 'failed login'
  AND f.host IS NOT DISTINCT FROM s.host AND f.local_user IS NOT DISTINCT FROM s.local_user
  AND (f.send_timestamp, f.event_id) < (s.send_timestamp, s.event_id)
  AND (s.earlier IS NULL OR (f.send_timestamp, f.event_id) > s.earlier)
GROUP BY ALL""",
)
NEW_LOGIN_SOURCES_SQL = _with(
    SESSION_LOGIN_CTE,
    """
SELECT event_id, host, local_user, remote_ip, send_timestamp,
  row_number() OVER (PARTITION BY local_user ORDER BY send_timestamp, event_id) - 1 AS known_sources
FROM (SELECT * FROM starts WHERE remote_ip IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY local_user, remote_ip ORDER BY send_timestamp, event_id) = 1)
QUALIFY known_sources > 0""",
)
HOST_SILENCES_SQL = """
WITH one AS (SELECT DISTINCT event_id, lower(headers['host']) AS host, epoch_us(received_at) AS seen
             FROM syslog_events WHERE headers['host'] <> ''),
gaps AS (SELECT *, lag(seen) OVER (PARTITION BY host ORDER BY seen) AS since FROM one)
SELECT host, count(*) AS events, make_timestamp(min(seen)) AS first_seen, make_timestamp(max(seen)) AS last_seen,
  make_timestamp(-(max((seen - since, -since)) FILTER (since IS NOT NULL))[2]) AS gap_start, max(seen - since) // 1000000 AS gap_seconds,
  ((SELECT epoch_us(max(received_at)) FROM syslog_events) - max(seen)) // 1000000 AS quiet_seconds
FROM gaps GROUP BY host"""
RUN_COMMANDS_SQL = _with(
    AUTH_CTE,
    """
SELECT event_id, command, host, send_timestamp, usr AS local_user, syslogtag
FROM auth_ts WHERE kind = 'ssh_command' AND send_timestamp IS NOT NULL""",
)
COMMAND_TABLE_SQL = _with(
    AUTH_CTE,
    """
SELECT command, host, send_timestamp, usr AS local_user, syslogtag
FROM auth_ts WHERE kind = 'ssh_command' AND send_timestamp IS NOT NULL""",
)
TIMESTAMP_REJECTS_SQL = _with(
    AUTH_CTE, 'SELECT event_id, kind, "timestamp" FROM auth_ts WHERE send_timestamp IS NULL'
)

# -- rules -----------------------------------------------------------------------------

RULE_TABLE_SQL = "SELECT rule, priority, sensors, ips, domains, accounts, programs, patterns FROM watch_rules"
RULES_FOR_SENSOR_SQL = RULE_TABLE_SQL + " WHERE list_contains(sensors, 'csl')"
RULE_VALUES_SQL = """
SELECT rule, field, CAST(pos AS INTEGER) AS pos, value FROM (
  SELECT rule, 'ips' AS field, generate_subscripts(ips, 1) AS pos, unnest(ips) AS value FROM watch_rules
  UNION ALL SELECT rule, 'domains', generate_subscripts(domains, 1), unnest(domains) FROM watch_rules
  UNION ALL SELECT rule, 'accounts', generate_subscripts(accounts, 1), unnest(accounts) FROM watch_rules
  UNION ALL SELECT rule, 'programs', generate_subscripts(programs, 1), unnest(programs) FROM watch_rules
  UNION ALL SELECT rule, 'patterns', generate_subscripts(patterns, 1), unnest(patterns) FROM watch_rules)
"""


def _field_test(field: str, test: str) -> str:
    return f"(r.{field} IS NULL OR len(list_filter(r.{field}, lambda v: v IS NOT NULL AND {test})) > 0)"


def _pairs_cte(test: str, extra: str = "") -> str:
    fields = " AND ".join(_field_test(f, test) for f in ("ips", "domains", "accounts", "programs", "patterns"))
    return f""",
active AS (SELECT * FROM watch_rules WHERE list_contains(sensors, 'csl'){extra}),
pairs AS (
  SELECT l.rid, l.event_id, r.rule, r.priority
  FROM log AS l CROSS JOIN active AS r
  WHERE l.body IS NOT NULL AND {fields}
),
first_rule AS (
  SELECT rid, any_value(event_id) AS event_id, arg_min(rule, (priority, rule)) AS event FROM pairs GROUP BY rid
)"""


CONTAINS_PAIRS = _pairs_cte("contains(l.body, v)")
EXACT_PAIRS = _pairs_cte("v = l.body")

RULE_MATCH_EXACT_SQL = _with(LOG_CTE + EXACT_PAIRS, "SELECT event_id, rule FROM pairs")
RULE_MATCH_CONTAINS_SQL = _with(LOG_CTE + CONTAINS_PAIRS, "SELECT event_id, rule FROM pairs")
TAG_FIRST_RULE_SQL = _with(LOG_CTE + CONTAINS_PAIRS, "SELECT event_id, event FROM first_rule")
PROCESS_EVENTS_AS_WRITTEN_SQL = _with(LOG_CTE + EXACT_PAIRS, "SELECT event_id, event FROM first_rule")
MONITORING_PROBE_SQL = _with(
    LOG_CTE + _pairs_cte("contains(l.body, v)", " AND contains(rule, 'MONITORING-patterns')"),
    """
SELECT l.event_id, CASE WHEN f.rid IS NULL THEN 'None found' ELSE 'Found alert' END AS probe
FROM log AS l LEFT JOIN first_rule AS f ON l.rid = f.rid""",
)
PROBE_STREAM_SQL = _with(
    LOG_CTE + _pairs_cte("contains(l.body, v)", " AND contains(rule, 'MONITORING-patterns')"),
    "SELECT event_id, 'Found alert' AS probe FROM first_rule",
)

# -- processing ---------------------------------------------------------------------------

PROCESSED_CTE = AUTH_CTE + CONTAINS_PAIRS + """,
processed AS (
  SELECT a.rid, a.event_id, a.kind, a.usr, a.ip, a.workstation, a.logon_id, a.command, NULL::VARCHAR AS event
  FROM auth AS a
  UNION ALL
  SELECT f.rid, f.event_id, NULL, NULL, NULL, NULL, NULL, NULL, f.event
  FROM first_rule AS f WHERE f.rid NOT IN (SELECT rid FROM auth)
),
enriched AS (
  SELECT p.*, l.received_at, l.body,
    map_concat(coalesce(l.headers, MAP {}::MAP(VARCHAR, VARCHAR)),
      map_from_entries(list_filter(
        [{'key': 'usr', 'value': p.usr}, {'key': 'ip', 'value': p.ip}, {'key': 'workstation', 'value': p.workstation},
         {'key': 'command', 'value': p.command}, {'key': 'event', 'value': p.event}],
        lambda e: e.value IS NOT NULL))) AS headers
  FROM processed AS p JOIN log AS l ON p.rid = l.rid
),
lines AS (
  SELECT *, 'Event: header:{' || coalesce(array_to_string(list_transform(list_sort(map_entries(headers)),
              lambda e: e.key || '=' || coalesce(e.value, 'null')), ', '), '') || '} body:' || coalesce(body, 'null') AS line
  FROM enriched
)"""

PROCESS_EVENTS_SQL = _with(
    PROCESSED_CTE, "SELECT event_id, kind, usr, ip, workstation, logon_id, command, event FROM processed"
)
CONSOLE_SINK_SQL = PROCESS_EVENTS_SQL
ENRICH_HEADERS_SQL = _with(PROCESSED_CTE, "SELECT event_id, headers FROM enriched")
FILTER_HEADER_VALUE_SQL = _with(
    PROCESSED_CTE, "SELECT event_id, kind, event FROM enriched WHERE list_contains(map_values(headers), 'Monitoring')"
)
FORMAT_EVENTS_SQL = _with(PROCESSED_CTE, "SELECT event_id, line FROM lines")
MONITORING_STREAM_SQL = _with(
    PROCESSED_CTE,
    "SELECT event_id, 'Filtered:' || line AS line FROM lines WHERE list_contains(map_values(headers), 'Monitoring')",
)
ALERTS_BY_RULE_SQL = _with(
    PROCESSED_CTE, "SELECT event, CAST(count(*) AS BIGINT) AS events FROM processed WHERE event IS NOT NULL GROUP BY event"
)
PROCESSED_BACKFILL_SQL = _with(
    PROCESSED_CTE, "SELECT event_id, received_at, headers, body, kind, event FROM enriched"
)

# -- sources -----------------------------------------------------------------------------------

LOG_STREAM_SOURCE_SQL = "SELECT event_id, received_at, headers, body FROM syslog_events"
REBALANCE_EVENTS_SQL = LOG_STREAM_SOURCE_SQL

# -- landing ------------------------------------------------------------------------------------

LANDING_CTE = r"""
landing AS (
  SELECT file_name, line_no, line,
    regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[\s\x{0B}]+|[\s\x{0B}]+$', '', 'g') AS t
  FROM log_landing
),
checked AS (
  SELECT *, coalesce(CASE WHEN NOT json_valid(t) THEN false WHEN json_type(t) <> 'OBJECT' THEN false ELSE
      (json_type(t, '$.event_id') = 'BIGINT'
           OR (json_type(t, '$.event_id') = 'UBIGINT'
               AND CAST(json_extract(t, '$.event_id') AS UBIGINT) <= 9223372036854775807))
      AND (json_type(t, '$.headers') IS NULL OR json_type(t, '$.headers') = 'NULL'
           OR (json_type(t, '$.headers') = 'OBJECT'
               AND list_bool_and(list_transform(
                     map_values(try(CAST(json_extract(t, '$.headers') AS MAP(VARCHAR, JSON)))),
                     lambda x: x IS NULL OR json_type(x) IN ('VARCHAR', 'NULL')))
               IS NOT FALSE))
      AND (json_type(t, '$.body') IS NULL OR json_type(t, '$.body') IN ('VARCHAR', 'NULL')) END, false) AS valid
  FROM landing
)"""

INGEST_JSON_LOGS_SQL = _with(
    LANDING_CTE,
    """
SELECT file_name, line_no, CAST(json_extract(t, '$.event_id') AS BIGINT) AS event_id,
  CASE WHEN json_type(t, '$.headers') = 'OBJECT'
       THEN try(CAST(json_extract(t, '$.headers') AS MAP(VARCHAR, VARCHAR))) END AS headers,
  json_extract_string(t, '$.body') AS body
FROM checked WHERE valid""",
)
LANDING_REJECTS_SQL = _with(LANDING_CTE, "SELECT file_name, line_no, line FROM checked WHERE NOT valid")


# -- reports and archive -------------------------------------------------------

_SUMMARY_COLUMNS = """
  count(*) FILTER (message_type = 'session start') AS logins,
  count(*) FILTER (message_type = 'session end') AS logouts,
  count(*) FILTER (message_type = 'failed login') AS failed_logins,
  count(*) FILTER (message_type = 'failed login' AND existing_user = 'N') AS unknown_users,
  count(*) FILTER (message_type IS NULL) AS commands,
  count(DISTINCT local_user) FILTER (message_type = 'session start') AS users,
  count(DISTINCT remote_ip) FILTER (message_type IN ('session start', 'failed login')) AS sources"""

AUDIT_SUMMARY_SQL = f"""
WITH both_tables AS (
  SELECT DISTINCT event_id, message_type, host, send_timestamp, local_user, remote_ip, existing_user FROM ({LOGIN_DATA_SQL})
  UNION ALL
  SELECT DISTINCT event_id, NULL, host, send_timestamp, local_user, NULL, NULL FROM ({RUN_COMMANDS_SQL})
),
days AS (SELECT *, CAST(send_timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM both_tables)
SELECT 'host', day, host, {_SUMMARY_COLUMNS} FROM days GROUP BY day, host
UNION ALL SELECT 'day', day, NULL, {_SUMMARY_COLUMNS} FROM days GROUP BY day
UNION ALL SELECT 'all', NULL, NULL, {_SUMMARY_COLUMNS} FROM days HAVING count(*) > 0
"""

RULE_SHADOWING_SQL = f"""
WITH pairs AS (SELECT DISTINCT event_id, rule FROM ({RULE_MATCH_CONTAINS_SQL})),
recognised AS (SELECT DISTINCT event_id FROM ({AUTH_EVENTS_SQL})),
tags AS (SELECT DISTINCT event_id, event FROM ({TAG_FIRST_RULE_SQL})),
fates AS (
  SELECT p.rule, CASE WHEN r.event_id IS NULL THEN t.event END AS tag, count(*) AS n
  FROM pairs AS p LEFT JOIN recognised AS r ON p.event_id = r.event_id JOIN tags AS t ON p.event_id = t.event_id
  GROUP BY ALL
)
SELECT a.rule, a.priority, coalesce(sum(n), 0), coalesce(sum(n) FILTER (f.rule IS NOT NULL AND tag IS NULL), 0),
  coalesce(sum(n) FILTER (tag = a.rule), 0), coalesce(sum(n) FILTER (tag <> a.rule), 0),
  arg_min(tag, (-n, tag)) FILTER (tag <> a.rule)
FROM watch_rules AS a LEFT JOIN fates AS f ON a.rule = f.rule
WHERE list_contains(a.sensors, 'csl')
GROUP BY a.rule, a.priority
"""

EVENT_ARCHIVE_SQL = f"""
WITH live AS (
  SELECT l.event_id, any_value(l.headers) AS headers, any_value(d.body) AS body, any_value(l.received_at) AS arrived
  FROM syslog_events AS l JOIN ({DECODE_BODY_SQL}) AS d ON l.event_id = d.event_id GROUP BY l.event_id
),
landed AS (
  SELECT i.*, a.file_modified AS arrived
  FROM ({INGEST_JSON_LOGS_SQL}) AS i JOIN log_landing AS a ON i.file_name = a.file_name AND i.line_no = a.line_no
  WHERE i.event_id NOT IN (SELECT event_id FROM live)
  QUALIFY row_number() OVER (PARTITION BY i.event_id ORDER BY i.file_name, i.line_no) = 1
),
every_event AS (
  SELECT event_id, 'live' AS origin, headers, body, arrived FROM live
  UNION ALL SELECT event_id, 'landed', headers, body, arrived FROM landed
)
SELECT event_id, origin, headers, body FROM every_event
"""
