"""Extraction edge cases on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from logsift.operators import audit, envelope, extract
from tests.rows import NT, SSH, log_df


def kinds(spark, rows):
    out = extract.auth_events(log_df(spark, rows)).collect()
    return {r["event_id"]: r.asDict() for r in out}


def test_leftmost_marker_picks_the_kind(spark):
    got = kinds(spark, [
        (1, SSH, "Failed password for invalid user Accepted from 10.0.0.1 port 22 ssh2"),
        (2, SSH, "Failed password for Accepted from 10.0.0.2 port 22 ssh2"),
        (3, SSH, "Accepted password for bob from 10.0.0.3 port 22 ssh2"),
        (4, SSH, "Accepted publickey for carol"),
        (5, SSH, "accepted password for dave from 10.0.0.5"),
        (6, SSH, "Failed publickey for erin from 10.0.0.6 port 22 ssh2"),
    ])
    assert got[1]["kind"] == "ssh_invalid_user" and got[1]["usr"] == "Accepted" and got[1]["ip"] == "10.0.0.1"
    assert got[2]["kind"] == "ssh_failure" and got[2]["usr"] == "Accepted"
    assert (got[3]["kind"], got[3]["usr"], got[3]["ip"]) == ("ssh_accept", "bob", "10.0.0.3")
    assert (got[4]["kind"], got[4]["usr"], got[4]["ip"]) == ("ssh_accept", "carol", None)
    assert 5 not in got and 6 not in got


def test_commands_and_logouts(spark):
    got = kinds(spark, [
        (1, SSH, "User bob attempting to execute command echo session closed on command line"),
        (2, SSH, "session closed"),
        (3, SSH, "pam_unix(sshd:session): session closed for user root"),
        (4, SSH, "User bob attempting to execute command ls on command line "),
        (5, SSH, "User bob attempting to execute command  on command line"),
    ])
    assert (got[1]["kind"], got[1]["usr"], got[1]["command"]) == ("ssh_command", "bob", "echo session closed")
    assert got[1]["route"] == "command"
    assert 2 not in got
    assert (got[3]["kind"], got[3]["usr"], got[3]["ip"]) == ("ssh_logout", "root", None)
    assert 4 not in got  # trailing space: the command pattern is anchored at the end
    assert got[5]["command"] == ""


def test_windows_branches(spark):
    base = "An account was successfully logged on. Subject: Account Name:SYSTEM New Logon: Account Name:Bob Logon ID:0x3E7A "
    got = kinds(spark, [
        (1, NT, base + "Network Information: Workstation Name: Source Network Address:192.168.1.7"),
        (2, NT, base + "Network Information: Workstation Name:WS7 Source Network Address:10.1.2.3"),
        (3, NT, base + "Network Information: Workstation Name:WS7 Source Network Address:-"),
        (4, NT, "User Logoff: User Name:Bob Source Network Address:-"),
        (5, NT, "User Logoff: User Name:WS7$ Domain:LAB"),
        (6, NT, base + "Network Information: Workstation Name:WS7 Source Network Address:fe80::1"),
        (7, NT, "Successful Network Logon: User Name:Ann Logon ID:(0x0,0x1A2B) Workstation Name:WS9 Source Network Address:10.9.9.9"),
        (8, NT, "Logon Failure: Reason:Bad password User Name:Zed$ Domain:LAB"),
    ])
    assert (got[1]["kind"], got[1]["usr"], got[1]["ip"], got[1]["logon_id"]) == ("win_dc_login", "Bob", "192.168.1.7", "0x3E7A")
    assert (got[2]["kind"], got[2]["workstation"]) == ("win_dc_login_ws", "WS7")
    assert 3 not in got
    assert (got[4]["kind"], got[4]["usr"]) == ("win_ts_logoff", "Bob")
    assert (got[5]["kind"], got[5]["usr"]) == ("win_ts_logoff", "WS7")
    assert 6 not in got  # the branch decides, then the IPv4 capture fails
    assert (got[7]["kind"], got[7]["usr"], got[7]["ip"], got[7]["workstation"], got[7]["logon_id"]) == (
        "win_ts_login", "Ann", "10.9.9.9", "WS9", "0x1A2B")
    assert (got[8]["kind"], got[8]["usr"], got[8]["ip"]) == ("win_ts_failure", "Zed", None)


def test_bad_rows_never_fail(spark):
    no_host = {k: v for k, v in SSH.items() if k != "host"}
    got = kinds(spark, [
        (1, None, "Accepted password for bob"),
        (2, SSH, None),
        (3, no_host, "Accepted password for bob"),
        (4, {**SSH, "usr": "stale"}, b"Accepted password for b\xffb from 1.2.3.4"),
        (5, {**SSH, "host": ""}, "Accepted password for x"),
    ])
    assert set(got) == {4, 5}
    assert got[4]["usr"] == "b�b"
    assert got[5]["host"] == ""


def test_decode_replaces_bad_bytes(spark):
    rows = envelope.decode_body(log_df(spark, [(1, None, b"a\xffb"), (2, None, None), (3, None, "café \t x")])).collect()
    by_id = {r["event_id"]: r["body"] for r in rows}
    assert by_id == {1: "a�b", 2: None, 3: "café \t x"}


def test_send_timestamps(spark):
    texts = {
        1: "2024-01-01T10:00:00.123456+01:00",
        2: "2024-01-01T10:00:00+01:00",
        3: "2024-01-01T10:00:00",
        4: "yesterday",
        5: "2024-01-01T10:00:00.123456789Z",
        6: " 2024-01-01T10:00:00Z",
        7: "Nov 03 10:00:00",
        8: "",
        9: "2024-02-30T10:00:00Z",
    }
    df = log_df(spark, [(i, {"timestamp": t}, "x") for i, t in texts.items()])
    got = {r["event_id"]: r["send_timestamp"] for r in audit.send_timestamps(df).collect()}
    assert got[1] == dt.datetime(2024, 1, 1, 9, 0, 0, 123456)
    assert got[2] == dt.datetime(2024, 1, 1, 9, 0, 0)
    assert got[5] == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert all(got[i] is None for i in (3, 4, 6, 7, 8, 9))


def test_audit_rows_partition_auth_events(spark, sf001):
    from logsift.sources.tables import read_log

    auth = extract.auth_events(read_log(spark, sf001))
    n_auth = auth.count()
    n_login = audit.login_rows(auth).count()
    n_cmd = audit.run_commands(auth).count()
    n_rej = audit.timestamp_rejects(auth).count()
    assert n_login + n_cmd + n_rej == n_auth
    windows = audit.login_rows(auth, audit.WIN_SESSION_START + audit.WIN_SESSION_END + audit.WIN_FAILED_LOGIN)
    assert windows.where((F.col("host") != F.lower("host")) | (F.col("local_user") != F.lower("local_user"))).count() == 0


def test_inference_only_adds_rows(spark, sf001):
    from logsift.sources.tables import read_log

    log = read_log(spark, sf001)
    plain = extract.auth_events(log)
    inferred = extract.auth_events(log, infer=True)
    assert plain.exceptAll(inferred).count() == 0
    got = kinds_inferred = extract.auth_events(
        log_df(spark, [(1, {"host": "h", "timestamp": "t"}, "sshd: Accepted password for u from 10.0.0.1 port 22 ssh2")]),
        infer=True,
    ).collect()
    assert kinds_inferred[0]["kind"] == "ssh_accept" and got[0]["syslogtag"] == "sshd"
