"""Sightings of watched values against plain Python."""

import pytest

from logsift.operators.envelope import decode_body
from logsift.operators.sightings import indicator_sightings
from logsift.schemas import RULE_FIELDS
from logsift.sources.tables import read_log, read_rules


@pytest.mark.parametrize("folder, strategy", [("sf001", None), ("odd", None), ("odd", "distributed")])
def test_each_watched_value_is_counted(spark, request, folder, strategy):
    folder = request.getfixturevalue(folder)
    log, rules = read_log(spark, folder), read_rules(spark, folder)
    watched = {}
    for r in rules.collect():
        for f in RULE_FIELDS if "csl" in (r.sensors or ()) else ():
            for value in r[f] or ():
                if value:
                    watched.setdefault((f, value), set()).add(r.rule)
    events = {r.event_id: r for r in decode_body(log).where("body is not null").collect()}
    expected = set()
    for (f, value), names in watched.items():
        own = [e for e in events.values() if value in e.body]
        hosts = {(e.headers or {}).get("host") for e in own} - {None}
        times = [e.received_at for e in own]
        expected.add((f, value, len(names), len(own), len(hosts), min(times, default=None), max(times, default=None)))
    found = indicator_sightings(log, rules, strategy).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
