"""Rule matching against a plain-Python evaluation of its definition.

Bodies and rules are drawn at random from a small vocabulary (made up for the
test) so that partial overlaps, repeated values, NULL elements, empty lists and
rules without fields all occur.
"""

import random

from logsift.operators import processing
from logsift.operators.rules import RuleMatcher
from logsift.schemas import RULE_FIELDS
from tests.compare import spark_rows
from tests.rows import SSH, log_df, rule, rules_df

WORDS = ["Failed", "password", "for", "root", "10.0.0.1", "10.0.0.10", "evil.example", "heartbeat",
         "é", "ü", "a", "ab", "abc", " ", "sudo", "/etc/shadow", "x$"]


def _random_rules(rng, n):
    out = []
    for i in range(n):
        fields = {}
        for f in RULE_FIELDS:
            roll = rng.random()
            if roll < 0.6:
                continue
            if roll < 0.65:
                fields[f] = []
            else:
                vals = [rng.choice(WORDS) + (rng.choice(WORDS) if rng.random() < 0.3 else "") for _ in range(rng.randint(1, 3))]
                if rng.random() < 0.1:
                    vals.append(None)
                fields[f] = vals
        sensors = rng.choice([("csl",), ("csl", "ids"), ("ids",), None, ()])
        out.append(rule(f"r{i:02d}{rng.choice(['', 'A', 'a'])}", rng.randint(0, 4), sensors=sensors, **fields))
    return out


def _brute(rules, rows, mode):
    """(event_id, rule) pairs and first tags by the definition, in Python."""
    active = [r for r in rules if r[2] is not None and "csl" in r[2]]
    pairs, first = [], {}
    for event_id, _, body in rows:
        if body is None:
            continue
        matched = []
        for name, priority, _, *lists in active:
            ok = True
            for values in lists:
                if values is None:
                    continue
                hit = any(v is not None and ((v in body) if mode == "contains" else (v == body)) for v in values)
                ok = ok and hit
            if ok:
                matched.append((priority, name))
        pairs.extend((event_id, name) for _, name in matched)
        if matched:
            first[event_id] = min(matched)[1]
    return pairs, first


def test_matching_equals_definition(spark):
    rng = random.Random(7)
    rules = _random_rules(rng, 40)
    rows = []
    for i in range(400):
        body = "".join(rng.choice(WORDS) for _ in range(rng.randint(0, 6)))
        rows.append((i, SSH, body if rng.random() > 0.02 else None))
    rows.append((1000, SSH, "heartbeat"))
    log = log_df(spark, rows)
    for mode in ("contains", "exact"):
        want_pairs, want_first = _brute(rules, rows, mode)
        for strategy in ("inline", "automaton", "distributed") if mode == "contains" else (None,):
            matcher = RuleMatcher.load(rules_df(spark, rules), mode=mode, strategy=strategy)
            got_pairs = spark_rows(processing.rule_pairs(log, matcher))
            assert got_pairs == spark_rows(spark.createDataFrame(want_pairs, "event_id bigint, rule string")), (mode, strategy)
            got_first = {r["event_id"]: r["event"] for r in processing.tag_first_rule(log, matcher).collect()}
            assert got_first == want_first, (mode, strategy)
