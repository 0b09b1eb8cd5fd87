"""Alerts of all sensors against plain Python, and over a restart."""

from collections import Counter

import pytest

from logsift.operators.envelope import decode_body
from logsift.operators.extract import auth_events
from logsift.schemas import LOG_SCHEMA, RULE_FIELDS, SENSOR_ALERT_SCHEMA
from logsift.sources.tables import read_log, read_rules
from logsift.streaming.jobs import read_batches, start_sensor_alert_stream


def alerts(log, rules):
    """What each sensor should be told, by trying its rules one after another."""
    logins = {r.event_id for r in auth_events(log, infer=True).select("event_id").collect()}
    ordered = sorted(rules.collect(), key=lambda r: (r.priority, r.rule))
    found = Counter()
    for e in decode_body(log).where("body is not null").collect():
        told = set()
        for r in ordered if e.event_id not in logins else ():
            own = {s for s in r.sensors or () if s is not None} - told
            if own and all(r[f] is None or any(v is not None and v in e.body for v in r[f]) for f in RULE_FIELDS):
                told |= own
                found.update((e.event_id, s, r.rule) for s in own)
    return found


@pytest.mark.parametrize("folder, strategy", [("sf001", None), ("odd", None), ("odd", "distributed")])
def test_each_sensor_gets_its_first_rule_over_a_restart(spark, request, tmp_path, folder, strategy):
    folder = request.getfixturevalue(folder)
    log, rules = read_log(spark, folder), read_rules(spark, folder)
    landed, out = str(tmp_path / "log"), str(tmp_path / "out")
    for part in log.randomSplit([0.5, 0.5], seed=3):
        part.write.mode("append").parquet(landed)
        stream = spark.readStream.schema(LOG_SCHEMA).parquet(landed)
        start_sensor_alert_stream(stream, rules, out, trigger=None, strategy=strategy).awaitTermination()
    found = read_batches(spark, f"{out}/alerts", SENSOR_ALERT_SCHEMA)
    expected = alerts(log, rules)
    assert Counter(tuple(r) for r in found.collect()) == expected and len({s for _, s, _ in expected}) > 1
