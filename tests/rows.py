"""Small hand-built log and rule tables for unit tests.

All hosts, users, addresses and log lines here are made up for the tests.
"""

import datetime as dt

from logsift.schemas import LOG_SCHEMA, RULE_SCHEMA

SSH = {"host": "h1", "timestamp": "2026-11-02T10:00:00.123456+01:00", "syslogtag": "sshd[1]:", "programname": "sshd"}
NT = {"host": "DC1.Example", "timestamp": "2026-11-02T10:00:00Z", "syslogtag": "NT:", "programname": "NT"}
WHEN = dt.datetime(2026, 11, 2, 9, 0, 0)


def log_df(spark, rows):
    """rows: (event_id, headers, body as str/bytes/None)."""
    data = []
    for event_id, headers, body in rows:
        if isinstance(body, str):
            body = body.encode("utf-8")
        data.append((event_id, WHEN, headers, bytearray(body) if body is not None else None))
    return spark.createDataFrame(data, LOG_SCHEMA)


def rule(name, priority=1, sensors=("csl",), **fields):
    values = {f: (list(fields[f]) if fields.get(f) is not None else None)
              for f in ("ips", "domains", "accounts", "programs", "patterns")}
    return (name, priority, list(sensors) if sensors is not None else None,
            values["ips"], values["domains"], values["accounts"], values["programs"], values["patterns"])


def rules_df(spark, rules):
    return spark.createDataFrame(rules, RULE_SCHEMA)
