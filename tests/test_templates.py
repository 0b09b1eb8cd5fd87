"""Templates of dropped events against plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from logsift.operators.envelope import decode_body
from logsift.operators.processing import process_events
from logsift.operators.rules import RuleMatcher
from logsift.operators.templates import message_templates, unhandled_events
from logsift.sources.tables import read_log, read_rules


@pytest.mark.parametrize("folder, chosen", [("sf001", "true"), ("odd", "false")])
def test_dropped_events_are_grouped_by_template(spark, request, tmp_path, folder, chosen):
    folder = request.getfixturevalue(folder)
    log, matcher = read_log(spark, folder), RuleMatcher.load(read_rules(spark, folder).where(chosen))
    kept = {r.event_id for r in process_events(log, matcher).select("event_id").collect()}
    events = {r.event_id: r for r in decode_body(log).where("body is not null").collect() if r.event_id not in kept}
    words = {i: re.findall("[^ \t\r\n]+", r.body) for i, r in events.items()}
    program = {i: (r.headers or {}).get("programname") for i, r in events.items()}
    sizes = Counter(program.values())
    places = Counter((program[i], k, w) for i, own in words.items() for k, w in enumerate(own))
    groups = defaultdict(list)
    for i, own in words.items():
        name = program[i]
        template = " ".join(w if places[name, k, w] * 100 >= sizes[name] else "*" for k, w in enumerate(own))
        groups[name, template].append(events[i])
    expected = {
        (
            *key, len(own), len({(r.headers or {}).get("host") for r in own} - {None}),
            min(r.received_at for r in own), max(r.received_at for r in own), min(own, key=lambda r: r.event_id).body,
        )
        for key, own in groups.items()
    }
    unhandled_events(log, matcher).write.parquet(f"{tmp_path}/events")
    table = message_templates(spark.read.parquet(f"{tmp_path}/events"))
    found = [tuple(r) for r in table.select("program", "template", "events", "hosts", "first_seen", "last_seen", "example").collect()]
    assert set(found) == expected and len(found) == len(expected) > 1
