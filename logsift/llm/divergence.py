"""How the sources of each language differ in the words they use.

A word stands out in a source the more often it occurs there and the less often in
the whole language.  So a word with many others ahead of it in both can't be among a
source's first, whatever the totals are.  Tasks drop such words from their share at
once; only the few left, a skyband, are brought together and ranked exactly.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.graph import stored

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
HELD_TERMS = 800_000  # how many counts a task holds before it passes them on
HELD_ROWS = 400_000
TERM_CHUNK = 4096
SOURCE_BLOCK = 256

_COUNTS = "lang string, source string, term string, n long, docs long"


def _count_terms(most: int):
    """A function that counts each term's occurrences and documents by language and source.

    It holds up to ``most`` terms before it passes them on.  Each group also gets a row without a term.
    """

    def rows(held):
        for (lang, source), (terms, docs) in held.items():
            names = pa.array([None, *terms], pa.binary()).cast(pa.string())
            columns = [[lang] * len(names), [source] * len(names), names, [0, *terms.values()], [0, *(docs[x] for x in terms)]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["lang", "source", "term", "n", "docs"])

    def run(batches):
        held: dict = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                terms, docs = held.setdefault((lang, source), (Counter(), Counter()))
                found = TERM.findall(text.lower())  # bytes: only A-Z change
                size -= len(terms)
                terms.update(found)
                docs.update(set(found))
                size += len(terms)
                if size > most:
                    yield from rows(held)
                    held, size = {}, 0
        yield from rows(held)

    return run


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Occurrences ``n`` of each kept term by language and source, and ``lang_n`` in the language.

    Each group also has a row with a null term, so that none gets lost.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count_terms(HELD_TERMS), _COUNTS)
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = Window.partitionBy("lang", "term")
    both = by_source.withColumn("lang_n", F.sum("n").over(in_lang)).withColumn("lang_docs", F.sum("docs").over(in_lang))
    return both.where((F.col("lang_docs") >= min_docs) | F.col("term").isNull()).select("lang", "source", "term", "n", "lang_n")


def skyband(n: np.ndarray, lang_n: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Which rows fewer than ``k`` others dominate: others with ``n`` not less, ``lang_n`` not greater and an earlier ``place``."""
    order = np.lexsort((place, lang_n, -n))  # nothing is dominated by what comes later
    kept = order[:0]
    for at in range(0, len(order), 512):
        rows = order[at : at + 512]
        others = np.concatenate([kept, rows])
        ahead = (n[others] >= n[rows, None]) & (lang_n[others] <= lang_n[rows, None]) & (place[others] < place[rows, None])
        kept = np.concatenate([kept, rows[ahead.sum(axis=1) < k]])
    return kept


def _skybands(k: int):
    """A function that leaves of the rows of a task each group's skyband."""

    def reduce(table: pa.Table) -> pa.Table:
        table = table.sort_by("term")
        groups: dict = {}
        for i, key in enumerate(zip(table["lang"].to_pylist(), table["source"].to_pylist())):
            groups.setdefault(key, []).append(i)
        n, lang_n = table["n"].to_numpy(), table["lang_n"].to_numpy()
        kept = [np.array(rows)[skyband(n[rows], lang_n[rows], np.arange(len(rows)), k)] for rows in groups.values()]
        return table.take(pa.array(np.concatenate(kept)))

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size > HELD_ROWS:
                held = reduce(pa.Table.from_batches(held)).to_batches()
                yield from held
                held, size = [], 0
        if size:
            yield from reduce(pa.Table.from_batches(held)).to_batches()

    return run


def _share(n: str) -> Column:
    """Occurrences as smoothed parts in a thousand million of the group's, exact for any totals."""
    return F.expr(f"1 + coalesce(cast({n} + 5 as decimal(20, 0)) * 1000000000 div nullif(total + 5 * n_terms, 0), 0)")


def _compare_sources(block: int):
    """A function that sums the differences of all pairs of sources of two blocks over one chunk of terms."""

    def run(key, table):
        _, a, b, chunk = (x.as_py() for x in key)
        heads = table.filter(table["term"].is_null()).sort_by("place")
        rows = table.filter(table["term"].is_valid())
        places, base = heads["place"].to_numpy(), heads["share"].to_numpy()
        terms = rows["term"].combine_chunks().dictionary_encode()
        shares = np.repeat(base[:, None], len(terms.dictionary), axis=1)
        shares[np.searchsorted(places, rows["place"].to_numpy()), terms.indices.to_numpy()] = rows["share"].to_numpy()
        # The base differences of all terms count once, in the first chunk; terms seen here replace theirs.
        absent = heads["n_terms"][0].as_py() * (chunk == 0) - shares.shape[1]
        out = []
        for i in np.flatnonzero(places // block == a).tolist():
            others = np.flatnonzero((places > places[i]) & (places // block == b))
            value = np.abs(shares[others] - shares[i]).sum(axis=1) + absent * np.abs(base[others] - base[i])
            out.append((np.full(len(others), i), others, value))
        first, second, value = (np.concatenate(x) for x in zip(*out))
        names, lang = heads["source"].combine_chunks(), pa.array([key[0].as_py()] * len(value), pa.string())
        return pa.table({"lang": lang, "source": names.take(pa.array(first)), "item": names.take(pa.array(second)), "value": value})

    return run


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the words of all sources of a language, and list each source's most telling words.

    Terms are runs of letters (any character beyond ASCII counts as one), with A-Z
    lower-cased; a language keeps those in at least ``min_docs`` of its documents.
    A term's share in a group is ``1 + floor(10**9 * (n + 5) / (total + 5 * terms))``.
    Rows with ``part`` "pair" give for each other source (``item``) of the language
    the sum of the differences in share over all kept terms, 0 without any.  Rows
    with ``part`` "term" give the first ``top`` terms of the source whose share there
    is above that in the language, by the difference.  ``rank`` runs by ``value``
    descending, then by the item's UTF-8 bytes.

    Null languages, sources and texts count as empty ones.  Repeated rows count
    each time.  An empty table gives no rows.
    """
    kept = stored(kept_terms(docs, min_docs))
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    sources = sources.join(langs, "lang").withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    sources = stored(sources.withColumn("blocks", F.expr(f"1 + max(place) over (partition by lang) div {SOURCE_BLOCK}")))

    occurring = kept.where("n > 0 and term is not null")
    merged = occurring.mapInArrow(_skybands(top), occurring.schema).repartition("lang", "source").mapInArrow(_skybands(top), occurring.schema)
    shares = merged.join(sources, ["lang", "source"]).withColumn("own", _share("n"))
    shares = shares.withColumn("total", F.col("lang_total")).withColumn("value", F.col("own") - _share("lang_n"))
    terms = shares.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    columns = ["lang", "source", "place", "blocks", "n_terms", "term", _share("n").alias("share")]
    chunks = F.expr(f"1 + n_terms div {TERM_CHUNK}")
    present = occurring.join(sources, ["lang", "source"]).select(*columns, F.pmod(F.xxhash64("term"), chunks).alias("chunk"))
    heads = sources.withColumn("term", F.lit(None).cast("string")).withColumn("n", F.lit(0))
    heads = heads.select(*columns, F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("chunk"))
    own = F.expr(f"place div {SOURCE_BLOCK}")
    cells = present.union(heads).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = cells.withColumn("a", F.least(own, "other")).withColumn("b", F.greatest(own, "other"))
    found = cells.groupBy("lang", "a", "b", "chunk").applyInArrow(_compare_sources(SOURCE_BLOCK), "lang string, source string, item string, value long")
    found = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = found.select("lang", both.alias("of"), "value").select("lang", "of.source", F.lit("pair").alias("part"), "of.item", "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = terms.union(pairs).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
