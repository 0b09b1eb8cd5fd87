"""Watchlist rules: loading, sensor selection, value listing and matching.

A rule matches an event when each of its watch fields that is not NULL has
at least one value that matches the decoded body: as a substring
(``contains`` mode) or as the whole body (``exact`` mode).  NULL fields are
ignored, a rule with no fields matches every body, an empty list and a NULL
element never match.  Values are literals, never patterns.

Substrings are matched without a shuffle where the active rules are small enough to
be compiled once on the driver, after a size check, into one of two row-local forms:

* ``inline`` (up to ``INLINE_VALUE_LIMIT`` values and rules): plain column
  expressions under ``CASE WHEN``, compiled by whole-stage codegen, so the first rule
  that matches stops the search;
* ``automaton`` (up to ``AUTOMATON_CHARACTERS`` in all values): an Aho-Corasick
  automaton over all values, sent once to each executor and run over Arrow batches;
  its cost per event grows with the body length, not with the number of rules.  Large
  CASE chains compile to methods too big for the JIT, so beyond a few dozen values
  the automaton is the faster of the two.

Larger watchlists stay distributed, and whole bodies are always matched by a join;
see ``rules_joined``.  All forms give the same rows.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.patterns import DEFAULT_SENSOR
from logsift.operators.rules_joined import DistributedRuleMatcher, ExactRuleMatcher
from logsift.schemas import RULE_FIELDS

# Rule sets up to this many values (plus rules) compile to inline expressions.
INLINE_VALUE_LIMIT = 64
# An automaton takes up to some 50 bytes for each character.
AUTOMATON_CHARACTERS = 8_000_000
MATCH_MODES = ("contains", "exact")


def rules_for_sensor(rules: DataFrame, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """Rules whose ``sensors`` list holds ``sensor`` as a whole element.

    NULL or empty sensor lists drop the rule; nothing raises.
    """
    return rules.where(F.coalesce(F.array_contains(F.col("sensors"), F.lit(sensor)), F.lit(False)))


def rule_values(rules: DataFrame) -> DataFrame:
    """One (rule, field, pos, value) row per element of the five watch lists.

    ``pos`` is 1-based; NULL elements, repeats and white space are kept;
    NULL and empty lists give no rows.  One pass, no union.
    """
    lists = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("vals")) for f in RULE_FIELDS])
    return (
        rules.select("rule", F.explode(lists).alias("fv"))
        .select("rule", F.col("fv.field").alias("field"), F.posexplode(F.col("fv.vals")).alias("p", "value"))
        .select("rule", "field", (F.col("p") + 1).cast("int").alias("pos"), "value")
    )


@dataclass(frozen=True)
class RuleSpec:
    """One compiled rule: name, priority and its present fields' values.

    ``fields`` holds one tuple of distinct non-NULL values per non-NULL field;
    an empty tuple is a present field that can never match.
    """

    rule: str
    priority: int
    fields: tuple


class RuleMatcher:
    """A compiled rule set in (priority, rule name) order, for values anywhere in a body."""

    def __init__(self, specs, strategy: str | None = None):
        # Lower priority first; ties by rule name in code-point order.
        self.specs = tuple(sorted(specs, key=lambda s: (s.priority, s.rule)))
        n_values = sum(len(vals) for s in self.specs for vals in s.fields)
        if strategy is None:
            strategy = "inline" if n_values + len(self.specs) <= INLINE_VALUE_LIMIT else "automaton"
        self.strategy = strategy

    # -- loading -----------------------------------------------------------

    @classmethod
    def load(cls, rules: DataFrame, mode: str = "contains", sensor: str | None = DEFAULT_SENSOR,
             strategy: str | None = None, name_contains: str | None = None):
        """Compile the active rules of ``rules`` (once per run).

        The size is checked with a distributed aggregate before any rule reaches
        the driver.
        """
        if mode not in MATCH_MODES:
            raise ValueError(f"match mode must be one of {MATCH_MODES}, not {mode!r}")
        active = rules_for_sensor(rules, sensor) if sensor is not None else rules
        if name_contains is not None:
            active = active.where(F.col("rule").contains(name_contains))
        if mode == "exact":
            return ExactRuleMatcher(active)
        texts = F.array_compact(F.concat(F.array("rule"), *[F.coalesce(f, F.array().cast("array<string>")) for f in RULE_FIELDS]))
        size = active.agg(F.sum(F.aggregate(texts, F.lit(0), lambda n, x: n + F.length(x) + 1))).first()[0] or 0
        if strategy == "distributed" or size > AUTOMATON_CHARACTERS:
            return DistributedRuleMatcher(active)
        specs = []
        for row in active.select("rule", "priority", *RULE_FIELDS).toLocalIterator():
            fields = []
            for f in RULE_FIELDS:
                vals = row[f]
                if vals is not None:
                    fields.append(tuple(sorted({v for v in vals if v is not None})))
            specs.append(RuleSpec(row["rule"], row["priority"], tuple(fields)))
        return cls(specs, strategy)

    def broadcast(self, spark):
        """The rule index as a broadcast, created once per matcher and context.

        A stream compiles its matcher once at start; reusing one broadcast
        lets each executor's Python workers keep the automaton they built
        for it across micro-batches instead of rebuilding it every batch.
        """
        held = self.__dict__.get("_broadcast")
        sc = spark.sparkContext
        if held is None or held[0] != sc.applicationId:
            held = (sc.applicationId, sc.broadcast(self.specs))
            self.__dict__["_broadcast"] = held
        return held[1]

    # -- inline expressions --------------------------------------------------

    def _value_test(self, body: Column, values) -> Column:
        if not values:
            return F.lit(False)
        cond = None
        for v in values:
            c = body.contains(v)
            cond = c if cond is None else (cond | c)
        return cond

    def rule_condition(self, spec: RuleSpec, body: Column) -> Column:
        """Boolean column: does ``spec`` match ``body``?  False for NULL bodies."""
        cond = body.isNotNull()
        for values in spec.fields:
            cond = cond & self._value_test(body, values)
        return F.coalesce(cond, F.lit(False))

    def first_expr(self, body: Column) -> Column:
        """Name of the first matching rule, or NULL (inline strategy)."""
        return self._memo(("first", body), lambda: self._first_expr(body))

    def all_expr(self, body: Column) -> Column:
        """Names of all matching rules in rule order (inline strategy)."""
        return self._memo(("all", body), lambda: self._all_expr(body))

    def _memo(self, key, build):
        # Expression trees are built once per matcher and body column, so a
        # stream re-planning each micro-batch does not rebuild them.
        cache = self.__dict__.setdefault("_exprs", {})
        name = (key[0], str(key[1]))
        if name not in cache:
            cache[name] = build()
        return cache[name]

    def _first_expr(self, body: Column) -> Column:
        out = None
        for spec in self.specs:
            cond, name = self.rule_condition(spec, body), F.lit(spec.rule)
            out = F.when(cond, name) if out is None else out.when(cond, name)
        return out if out is not None else F.lit(None).cast("string")

    def _all_expr(self, body: Column) -> Column:
        if not self.specs:
            return F.array().cast("array<string>")
        return F.array_compact(F.array(*[F.when(self.rule_condition(s, body), F.lit(s.rule)) for s in self.specs]))

    # -- DataFrame API -------------------------------------------------------

    def explode_matches(self, df: DataFrame, keep, body: str = "body", out: str = "rule") -> DataFrame:
        """``keep`` columns plus ``out``, one row per matching rule.

        The generator takes the match expression itself, not a column that
        holds it: Catalyst infers a ``size(...) > 0`` filter from an exploded
        column and pushes it below the projections with every alias
        substituted, evaluating the expression (and the body decoding) many
        times per row.
        """
        if self.strategy == "inline":
            return df.select(*keep, F.explode(self.all_expr(F.col(body))).alias(out))
        matched = _automaton_matches(df.select(*keep, body), self, body, "_matched", first_only=False)
        return matched.select(*keep, F.explode(F.coalesce(F.col("_matched"), F.array())).alias(out))

    def with_first(self, df: DataFrame, body: str = "body", out: str = "event") -> DataFrame:
        """Add ``out``: the first matching rule name, or NULL."""
        if self.strategy == "inline":
            return df.withColumn(out, self.first_expr(F.col(body)))
        return _automaton_matches(df, self, body, out, first_only=True)


# -- automaton strategy ------------------------------------------------------

_AUTOMATA = {}


def _compile_automaton(specs):
    """Worker-side index: automaton plus value-to-rule map."""
    import ahocorasick

    ids = {}
    postings = []  # value id -> list of (rule index, field index)
    need = []
    catch_all = []
    for ri, spec in enumerate(specs):
        need.append(len(spec.fields))
        if not spec.fields:
            catch_all.append(ri)
        for fi, values in enumerate(spec.fields):
            for v in values:
                vid = ids.setdefault(v, len(ids))
                if vid == len(postings):
                    postings.append([])
                postings[vid].append((ri, fi))
    automaton = ahocorasick.Automaton()
    for v, vid in ids.items():
        if v:
            automaton.add_word(v, vid)
    if len(automaton):
        automaton.make_automaton()
    else:
        automaton = None
    empty_id = ids.get("")  # the empty string occurs in every body
    return automaton, postings, need, catch_all, empty_id


def _match_one(text, index, names, first_only):
    automaton, postings, need, catch_all, empty_id = index
    if text is None:
        return None if first_only else []
    hits = set()
    if automaton is not None:
        hits.update(vid for _, vid in automaton.iter(text))
    if empty_id is not None:
        hits.add(empty_id)
    found = {}
    for vid in hits:
        for ri, fi in postings[vid]:
            found.setdefault(ri, set()).add(fi)
    matched = sorted([ri for ri, fs in found.items() if len(fs) == need[ri]] + catch_all)
    if first_only:
        return names[matched[0]] if matched else None
    return [names[ri] for ri in matched]


def _automaton_matches(df: DataFrame, matcher: RuleMatcher, body: str, out: str, first_only: bool) -> DataFrame:
    """Add the matches as a column; only ``body`` goes to Python and only the rule names come back."""
    from logsift.session import ship_package

    spark = df.sparkSession
    ship_package(spark)
    shared = matcher.broadcast(spark)
    key = (spark.sparkContext.applicationId, shared._jbroadcast.id())
    names = [s.rule for s in matcher.specs]
    kind, out_type = (pa.string(), "string") if first_only else (pa.list_(pa.string()), "array<string>")

    def match(bodies: pa.Array) -> pa.Array:
        index = _AUTOMATA.get(key)
        if index is None:
            _AUTOMATA.clear()  # a worker keeps the index of one matcher only
            index = _AUTOMATA[key] = _compile_automaton(shared.value)
        return pa.array([_match_one(t, index, names, first_only) for t in bodies.to_pylist()], kind)

    # Marked nondeterministic so that no filter on the result runs it a second time.
    return df.withColumn(out, F.arrow_udf(match, out_type).asNondeterministic()(F.col(body)))
