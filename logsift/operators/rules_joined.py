"""Rule matching by joins: whole bodies, and substrings for watchlists of any size.

Both matchers work on bodies alone, so they need no event id, and rows with equal
bodies get equal results.  Nothing reaches the driver but the first of the rules
without watch fields.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.schemas import RULE_FIELDS
from logsift.session import run_folder

GRAM = 4
NAMES_IN_ROW = 1000


def _present_fields() -> Column:
    return reduce(lambda a, b: a + b, (F.col(f).isNotNull().cast("int") for f in RULE_FIELDS))


def _field_values(rules: DataFrame) -> DataFrame:
    """(rule, priority, n_fields, field, value), once for every value of every rule; NULL elements never match."""
    lists = F.array(*[F.struct(F.lit(i).alias("field"), F.col(f).alias("vals")) for i, f in enumerate(RULE_FIELDS)])
    rows = rules.select("rule", "priority", _present_fields().alias("n_fields"), F.explode(lists).alias("fv"))
    rows = rows.select("rule", "priority", "n_fields", "fv.field", F.explode("fv.vals").alias("value"))
    return rows.where("value is not null").distinct()


def _in_all_fields(hits: DataFrame, by: str) -> DataFrame:
    """The (``by``, rule) pairs with a hit in every field that the rule has."""
    found = hits.groupBy(by, "rule", "priority", "n_fields").agg(F.count_distinct("field").alias("hit_fields"))
    return found.where("hit_fields = n_fields").select(by, "rule", "priority")


class ExactRuleMatcher:
    """Rules that match whole bodies.

    A body equals a value of every list of a rule only if that value is in all of
    them.  So each rule comes down to the values its lists share, and matching to
    one join of those with the bodies.
    """

    strategy = "exact"

    def __init__(self, active: DataFrame):
        self.by_key = self._table(active)
        # Rules without fields match every body.
        self.open_rules = active.where(_present_fields() == 0).select("rule", "priority")
        self.open_first = self.open_rules.orderBy("priority", "rule").first()

    def _table(self, active: DataFrame) -> DataFrame | None:
        return _in_all_fields(_field_values(active), "value").withColumnRenamed("value", "_key")

    def _matches(self, df: DataFrame, body: str) -> tuple[Column, DataFrame]:
        """What to join the rows of ``df`` on, and (_key, rule, priority) of the rules that match."""
        return F.col(body), self.by_key

    def with_first(self, df: DataFrame, body: str = "body", out: str = "event") -> DataFrame:
        """Add ``out``: the first matching rule by (priority, name), or NULL."""
        key, matched = self._matches(df, body)
        first = matched.groupBy("_key").agg(F.min(F.struct("priority", "rule")).alias("_first"))
        best = F.col("_first")
        if self.open_first:
            anyway = F.struct(F.lit(self.open_first.priority).alias("priority"), F.lit(self.open_first.rule).alias("rule"))
            best = F.least(best, anyway)
        name = F.when(F.col(body).isNotNull(), best["rule"])
        return df.join(first, key == F.col("_key"), "left").select(*df.columns, name.alias(out))

    def explode_matches(self, df: DataFrame, keep, body: str = "body", out: str = "rule") -> DataFrame:
        """``keep`` columns plus ``out``, one row per matching rule and input row."""
        key, matched = self._matches(df, body)
        pairs = df.join(matched, key == F.col("_key")).select(*keep, F.col("rule").alias(out))
        if not self.open_first:
            return pairs
        parts = self.open_rules.count() // NAMES_IN_ROW + 1
        names = self.open_rules.groupBy(F.pmod(F.xxhash64("rule"), F.lit(parts)).alias("_part")).agg(F.collect_list("rule").alias("_names"))
        rows = df.where(F.col(body).isNotNull()).select(*keep, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("_part"))
        return pairs.unionByName(rows.join(names, "_part").select(*keep, F.explode("_names").alias(out)))


class DistributedRuleMatcher(ExactRuleMatcher):
    """Rules whose values are searched for in the bodies, for watchlists too large for every task.

    Each value hangs on one of its runs of ``GRAM`` characters, the one that fewest
    values have, so that thousands of addresses with a common prefix don't hang on
    one run; a shorter value hangs on itself.  A body proposes the values on its own
    runs, and a search then confirms them.  A value that occurs in a body has all
    its runs there, so none is missed.
    """

    strategy = "distributed"

    def _table(self, active: DataFrame) -> None:
        self.values = _field_values(active)
        self.anchors = _anchors(self.values.select("value").distinct())
        self.sizes = sorted(r[0] for r in self.anchors.select(F.length("gram")).distinct().collect())

    def _matches(self, df: DataFrame, body: str) -> tuple[Column, DataFrame]:
        bodies = df.select(F.col(body).alias("_text")).where("_text is not null").distinct()
        bodies = bodies.withColumn("_key", _text_key("_text"))
        runs = F.flatten(F.array(*[_runs(F.col("_text"), n) for n in self.sizes])) if self.sizes else F.array().cast("array<string>")
        proposed = bodies.select("_key", F.explode(F.array_distinct(runs)).alias("gram")).join(self.anchors, "gram")
        hits = proposed.join(bodies, "_key").where(F.contains("_text", "value")).select("_key", "value")
        return _text_key(body), _in_all_fields(hits.join(self.values, "value"), "_key")


def _text_key(column: str) -> Column:
    return F.unhex(F.md5(F.col(column).cast("binary")))


def _runs(text: Column, n: int) -> Column:
    """Every run of ``n`` characters of a text."""
    if not n:
        return F.array(F.lit(""))
    starts = F.sequence(F.lit(1), F.length(text) - n + 1)
    return F.when(F.length(text) >= n, F.transform(starts, lambda i: F.substring(text, i, n))).otherwise(F.array().cast("array<string>"))


def _anchors(values: DataFrame) -> DataFrame:
    """(value, gram): the run on which each value hangs, the earlier one in code-point order among equally rare ones.

    The table is written to the shared folder: it is made once per run and then
    joined with every batch of events.
    """
    spark = values.sparkSession
    runs = F.when(F.length("value") < GRAM, F.array("value")).otherwise(_runs(F.col("value"), GRAM))
    grams = values.select("value", F.explode(F.array_distinct(runs)).alias("gram"))
    freq = grams.groupBy("gram").agg(F.count("*").alias("n"))
    best = grams.join(freq, "gram").groupBy("value").agg(F.min(F.struct("n", "gram")).alias("best"))
    path = run_folder(spark, "rule_anchors")
    best.select("value", "best.gram").write.parquet(path)
    return spark.read.schema("value string, gram string").parquet(path)
