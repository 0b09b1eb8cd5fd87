"""Session reports against plain Python."""

import datetime as dt
import random

import pytest

from logsift.operators.sessions import command_origins, session_commands, session_durations, session_logins
from logsift.sources.tables import read_session_log


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_each_end_closes_the_latest_open_start(spark, request, folder):
    logins = session_logins(read_session_log(spark, request.getfixturevalue(folder)))
    rows = [r for r in logins.collect() if r.message_type != "failed login"]
    open_starts, expected = {}, {}
    for r in sorted(rows, key=lambda r: (r.send_timestamp, r.event_id)):
        key = (r.kind[:3], r.host, r.logon_id, None if r.logon_id else r.local_user)
        if r.message_type == "session start":
            open_starts.setdefault(key, []).append(r)
            expected[r.event_id] = (None, None)
        elif open_starts.get(key):
            start = open_starts[key].pop()
            expected[start.event_id] = (r.event_id, (r.send_timestamp - start.send_timestamp).total_seconds() // 1)
    found = session_durations(logins).collect()
    assert {r.start_event_id: (r.end_event_id, r.duration_seconds) for r in found} == expected
    assert len(found) == len(expected)
    assert folder == "odd" or any(end for end, _ in expected.values())


def _origins(commands, sessions):
    """Each command with the latest session that had begun and not ended, by trying them all."""
    expected = []
    for c in commands:
        own = [
            (s.started_at, s.start_event_id, s.remote_ip)
            for s in sessions
            if (s.host, s.local_user) == (c.host, c.local_user) and s.started_at <= c.send_timestamp
            and (s.ended_at is None or s.ended_at >= c.send_timestamp)
        ]
        expected.append((c.event_id, c.command, *(max(own, key=lambda x: x[:2])[1:] if own else (None, None))))
    return sorted(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_commands_belong_to_the_latest_open_session(spark, request, folder):
    log = read_session_log(spark, request.getfixturevalue(folder))
    logins, commands = session_logins(log), session_commands(log)
    found = command_origins(commands, logins).collect()
    sessions = session_durations(logins.where("kind like 'ssh%'")).collect()
    assert sorted((r.event_id, r.command, r.start_event_id, r.remote_ip) for r in found) == _origins(commands.collect(), sessions)
    assert any(r.start_event_id for r in found)


def test_commands_at_the_instants_of_starts_and_ends(spark):
    # Logins and commands made up for the test, many at the same few instants.
    rng = random.Random(6)
    zero = dt.datetime(2026, 11, 2, 9, 0, 0)
    logins, commands = [], []
    for i in range(900):
        at = zero + dt.timedelta(minutes=20 * rng.randrange(60))
        host, user = rng.choice(["h1", "h2", None]), rng.choice(["bob", None])
        if rng.random() < 0.4:
            commands.append((i, f"run {i}", host, at, user, "t"))
        else:
            kind, step = rng.choice([("ssh_accept", "session start"), ("ssh_logout", "session end")])
            logins.append((i, step, host, at, "t", user, f"10.0.0.{i % 9}", "Y", kind, None))
    logins = spark.createDataFrame(
        logins, "event_id long, message_type string, host string, send_timestamp timestamp, syslogtag string, local_user string, "
        "remote_ip string, existing_user string, kind string, logon_id string"
    )
    commands = spark.createDataFrame(
        commands, "event_id long, command string, host string, send_timestamp timestamp, local_user string, syslogtag string"
    )
    found = command_origins(commands, logins).collect()
    expected = _origins(commands.collect(), session_durations(logins).collect())
    assert sorted((r.event_id, r.command, r.start_event_id, r.remote_ip) for r in found) == expected
