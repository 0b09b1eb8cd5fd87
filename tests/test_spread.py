"""The spread of an intrusion against a replay of all logins in order."""

import datetime as dt
import random

import pytest

from logsift.operators.sessions import session_logins
from logsift.operators.spread import intrusion_spread
from logsift.sources.tables import read_rules, read_session_log
from tests.rows import rule, rules_df


def replay(logins, watched):
    suspect, used, users = {ip: (None, -1) for ip in watched}, {}, {}
    for user, ip, at, event_id in sorted(logins, key=lambda r: r[2:]):
        if user in users:
            if ip not in used[user] and ip not in suspect:
                suspect[ip] = (user, users[user][4])
        elif ip in suspect:
            source, hops = suspect[ip]
            users[user] = (event_id, ip, at, source, hops + 1)
        used.setdefault(user, set()).add(ip)
    return {(user, *found) for user, found in users.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_of_users_and_addresses(spark, seed):
    # Users, addresses and logins are made up.
    draw = random.Random(seed)
    start = dt.datetime(2026, 11, 2)
    logins = [
        (f"u{(k := draw.randrange(40))}", f"10.0.0.{(k + draw.randrange(10)) % 40}", start + dt.timedelta(seconds=draw.randrange(90)), i)
        for i in range(400)
    ]
    rows = [("session start", *r) for r in logins] + [("failed login", "u9", "10.0.0.0", start, 900), ("session start", "u9", None, start, 901)]
    table = spark.createDataFrame(rows, "message_type string, local_user string, remote_ip string, send_timestamp timestamp, event_id long")
    rules = rules_df(spark, [rule("r", ips=["10.0.0.0", None]), rule("other", sensors=("x",), ips=["10.0.0.20"]), rule("none")])
    found = [tuple(r) for r in intrusion_spread(table, rules).collect()]
    expected = replay(logins, {"10.0.0.0"})
    assert set(found) == expected and len(found) == len(expected) and max(r[-1] for r in found) > 2


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spread_over_session_log(spark, request, folder):
    folder = request.getfixturevalue(folder)
    logins, rules = session_logins(read_session_log(spark, folder)), read_rules(spark, folder)
    rows = logins.where("message_type = 'session start' and remote_ip is not null").collect()
    watched = {ip for r in rules.collect() if "csl" in (r.sensors or ()) for ip in r.ips or ()}
    expected = replay([(r.local_user, r.remote_ip, r.send_timestamp, r.event_id) for r in rows], watched)
    found = [tuple(r) for r in intrusion_spread(logins, rules).collect()]
    assert set(found) == expected and len(found) == len(expected)
