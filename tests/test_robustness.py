"""No input row makes a job fail; partitioning never changes results."""

import random

from logsift.operators import audit, extract, processing
from logsift.operators.rules import RuleMatcher
from logsift.plans import jobs
from logsift.sources.tables import read_log, read_rules
from tests.compare import spark_rows
from tests.rows import NT, SSH, log_df

# Fragments of log lines, made up for the test, glued with random bytes.
PIECES = [b"Accepted ", b"Failed password for ", b"invalid user ", b"session closed for user ", b"from ",
          b"User ", b" attempting to execute command ", b" on command line", b"An account was successfully logged on",
          b"New Logon:", b"Account Name:", b"Source Network Address:", b"Network Information: Workstation Name: ",
          b"User Logoff", b"User Name:", b"Logon ID:(0x0,", b"Successful Network Logon:", b"10.0.0.1", b"$", b"\xff",
          b"\xe9", b"\xc3\xa9", b"\t", b" ", b"\x80", b":"]


def test_random_bodies_never_fail(spark, sf001):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        body = b"".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12)))
        headers = rng.choice([SSH, NT, None, {"host": "h"}, {**SSH, "timestamp": "yesterday"}])
        rows.append((i, headers, body if rng.random() > 0.05 else None))
    log = log_df(spark, rows)
    auth = extract.auth_events(log)
    assert auth.count() <= len(rows)
    assert audit.login_rows(auth).count() + audit.run_commands(auth).count() + audit.timestamp_rejects(auth).count() \
        == auth.count()
    matcher = RuleMatcher.load(read_rules(spark, sf001))
    assert processing.format_events(log, matcher).count() <= len(rows)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    log = read_log(spark, sf001)
    matcher = RuleMatcher.load(read_rules(spark, sf001))
    one = processing.process_events(log.coalesce(1), matcher)
    many = processing.process_events(log.repartition(13), matcher)
    assert spark_rows(one) == spark_rows(many)


def test_rebalance_keeps_rows_in_n_partitions(spark, sf001):
    out = jobs.rebalance_events(spark, sf001)
    assert out.rdd.getNumPartitions() == 3
    assert spark_rows(out) == spark_rows(read_log(spark, sf001))


def test_single_row_group_tables_are_spread(spark, sf001, odd):
    from logsift.sources.tables import read_landing

    cores = spark.sparkContext.defaultParallelism
    for folder in (sf001, odd):
        assert read_log(spark, folder).rdd.getNumPartitions() == cores
        assert read_landing(spark, folder).rdd.getNumPartitions() == cores
