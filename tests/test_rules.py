"""Rule matching: edge cases, laws and agreement of the two strategies."""

from pyspark.sql import functions as F

from logsift.operators import processing
from logsift.operators.rules import RuleMatcher, rule_values, rules_for_sensor
from logsift.sources.tables import read_log, read_rules
from tests.compare import spark_rows
from tests.rows import SSH, log_df, rule, rules_df


def _first(spark, rules, rows, mode="contains", strategy=None):
    matcher = RuleMatcher.load(rules_df(spark, rules), mode=mode, strategy=strategy)
    out = processing.tag_first_rule(log_df(spark, rows), matcher).collect()
    return {r["event_id"]: r["event"] for r in out}


def test_rule_semantics(spark):
    rules = [
        rule("all-fields", 5, patterns=["heartbeat"], programs=["cron"]),
        rule("two-fields", 3, domains=["evil.example"], ips=["10.1."]),
        rule("empty-list", 1, programs=[]),
        rule("null-element", 2, patterns=[None, "segfault"]),
        rule("inactive", 0, sensors=("csl-test",), patterns=["heartbeat"]),
        rule("no-sensors", 0, sensors=None, patterns=["heartbeat"]),
        rule("Zeta", 4, patterns=["tie"]),
        rule("alpha", 4, patterns=["tie"]),
    ]
    rows = [
        (1, SSH, "cron heartbeat"),
        (2, SSH, "heartbeat"),
        (3, SSH, "query evil.example from 10.1.2.3"),
        (4, SSH, "query evil.example from 10.2.2.3"),
        (5, SSH, "app segfault"),
        (6, SSH, "tie"),
        (7, SSH, None),
    ]
    for strategy in ("inline", "automaton", "distributed"):
        got = _first(spark, rules, rows, strategy=strategy)
        assert got == {1: "all-fields", 3: "two-fields", 5: "null-element", 6: "Zeta"}, strategy


def test_catch_all_rule_and_exact_mode(spark):
    rules = [rule("catch-all", 9), rule("exact", 1, patterns=["heartbeat"])]
    rows = [(1, SSH, "heartbeat"), (2, SSH, "heartbeat ok"), (3, SSH, None)]
    assert _first(spark, rules, rows, "exact") == {1: "exact", 2: "catch-all"}
    for strategy in ("inline", "automaton", "distributed"):
        assert _first(spark, rules, rows, "contains", strategy) == {1: "exact", 2: "exact"}


def test_empty_rule_table_keeps_only_auth_events(spark):
    rows = [(1, SSH, "Accepted password for bob"), (2, SSH, "heartbeat")]
    matcher = RuleMatcher.load(rules_df(spark, []))
    out = processing.process_events(log_df(spark, rows), matcher).collect()
    assert [(r["event_id"], r["kind"], r["event"]) for r in out] == [(1, "ssh_accept", None)]


def test_strategies_agree_on_test_tables(spark, sf001):
    log, rules = read_log(spark, sf001), read_rules(spark, sf001)
    inline, automaton, distributed = (RuleMatcher.load(rules, strategy=s) for s in ("inline", "automaton", "distributed"))
    assert spark_rows(processing.rule_pairs(log, inline)) == spark_rows(processing.rule_pairs(log, automaton))
    assert spark_rows(processing.tag_first_rule(log, inline)) == spark_rows(processing.tag_first_rule(log, automaton))
    assert spark_rows(processing.process_events(log, distributed)) == spark_rows(processing.process_events(log, automaton))


def test_whole_bodies_are_matched_by_joins_alone(spark, sf001):
    matcher = RuleMatcher.load(read_rules(spark, sf001), mode="exact")
    pairs = processing.rule_pairs(read_log(spark, sf001), matcher)
    assert "Python" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_large_watchlists_need_no_event_ids_and_have_no_limits(spark, monkeypatch):
    from logsift.operators import rules as rules_module

    # Rules made up for the test: many short values, and many rules without watch fields.
    rules = [rule(f"short {i}", i, patterns=[f"{i:03d}"]) for i in range(900)] + [rule(f"open {i}", 950) for i in range(1100)]
    log = log_df(spark, [(None, SSH, "x 123 y"), (None, SSH, "x 123 y"), (1, SSH, "other"), (1, SSH, None)])
    monkeypatch.setattr(rules_module, "AUTOMATON_CHARACTERS", 100)
    matcher = RuleMatcher.load(rules_df(spark, rules))
    assert matcher.strategy == "distributed"
    assert spark_rows(processing.tag_first_rule(log, matcher)) == {(None, "short 123"): 2, (1, "open 0"): 1}
    assert processing.rule_pairs(log, matcher).count() == 2 * 1101 + 1100


def test_matching_laws(spark, sf001):
    log, rules = read_log(spark, sf001), read_rules(spark, sf001)
    exact = processing.rule_pairs(log, RuleMatcher.load(rules, mode="exact"))
    contains = processing.rule_pairs(log, RuleMatcher.load(rules, mode="contains"))
    assert exact.exceptAll(contains).count() == 0
    # Rule row order does not matter; one tag per input row at most.
    shuffled = rules.orderBy(F.desc("rule"))
    a = processing.tag_first_rule(log, RuleMatcher.load(rules))
    b = processing.tag_first_rule(log.repartition(5), RuleMatcher.load(shuffled))
    assert spark_rows(a) == spark_rows(b)
    assert a.count() <= log.where(F.col("body").isNotNull()).count()
    processed = processing.process_events(log, RuleMatcher.load(rules))
    assert processed.count() <= log.count()


def test_alert_counts_sum_to_tagged_rows(spark, sf001):
    log, rules = read_log(spark, sf001), read_rules(spark, sf001)
    processed = processing.process_events(log, RuleMatcher.load(rules))
    counts = processing.alerts_by_rule(processed)
    total = counts.agg(F.sum("events")).first()[0]
    assert total == processed.where(F.col("event").isNotNull()).count()


def test_rule_values_and_sensor_filter(spark):
    rules = rules_df(spark, [
        rule("a", patterns=["x", None, "x"], ips=[]),
        rule("b", sensors=("CSL", "csl-test"), domains=["d "]),
        rule("c", sensors=()),
    ])
    values = sorted(tuple(r) for r in rule_values(rules).collect())
    assert values == [("a", "patterns", 1, "x"), ("a", "patterns", 2, None), ("a", "patterns", 3, "x"),
                      ("b", "domains", 1, "d ")]
    assert [r["rule"] for r in rules_for_sensor(rules).collect()] == ["a"]


def test_inline_plan_stays_in_the_jvm(spark, sf001):
    from logsift.sources.tables import _read
    from logsift.schemas import LOG_SCHEMA

    log = _read(spark, sf001, "syslog_events", LOG_SCHEMA)
    df = processing.process_events(log, RuleMatcher.load(read_rules(spark, sf001), strategy="inline"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_automaton_plan_has_one_python_step_and_no_shuffle(spark, sf001):
    from logsift.sources.tables import _read
    from logsift.schemas import LOG_SCHEMA

    log = _read(spark, sf001, "syslog_events", LOG_SCHEMA)
    matcher = RuleMatcher.load(read_rules(spark, sf001))
    assert matcher.strategy == "automaton"
    plan = processing.process_events(log, matcher)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_rules_from_json_files(spark, sf001):
    import tempfile

    from logsift.sources.tables import read_rules_json

    folder = tempfile.mkdtemp(prefix="rules-json-")
    read_rules(spark, sf001).write.mode("overwrite").json(folder)
    assert spark_rows(read_rules_json(spark, folder)) == spark_rows(read_rules(spark, sf001))


def test_empty_value_matches_alike_in_all_strategies(spark):
    rules = rules_df(spark, [rule("any", patterns=[""])])
    log = spark.createDataFrame([(1, "abc"), (2, ""), (3, None)], "event_id long, body string")
    for mode, strategy, expected in (
        ("contains", "inline", [1, 2]), ("contains", "automaton", [1, 2]), ("contains", "distributed", [1, 2]), ("exact", None, [2])
    ):
        tagged = RuleMatcher.load(rules, mode=mode, strategy=strategy).with_first(log, "body", "event")
        assert sorted(r.event_id for r in tagged.where("event is not null").collect()) == expected, (mode, strategy)


def test_tagging_leaves_other_columns_unchanged(spark):
    rules = rules_df(spark, [rule("a", patterns=["x"])])
    log = spark.sql("select 1L event_id, timestamp'2026-10-25 00:30:00Z' received_at, 'x' body")
    before = log.selectExpr("unix_micros(received_at)").first()[0]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    try:
        tagged = RuleMatcher.load(rules, strategy="automaton").with_first(log, "body", "event")
        assert tagged.selectExpr("unix_micros(received_at)", "event").first() == (before, "a")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
