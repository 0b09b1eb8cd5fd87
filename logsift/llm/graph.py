"""Connected components of links between rows, and stored intermediate tables."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import run_folder


def stored(df: DataFrame) -> DataFrame:
    """The rows, written once to the cluster's shared folder so that nothing before them runs again."""
    path = run_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_repeated(rows: DataFrame, found: DataFrame, key: str, times: str, total: int) -> DataFrame:
    """Left join of ``rows`` with ``found``, where any key may hold most of the rows.

    ``found`` has one row per key, and its column ``times`` tells how many rows have
    it.  Keys of more than a thousandth of ``total``, the number of rows, are sent to
    all tasks; there are less than a thousand.  Only the others are shuffled.
    """
    large = F.col(times) > total / 1000
    heavy = F.broadcast(found.where(large).drop(times))
    light = rows.join(heavy.select(key), key, "left_anti").join(found.where(~large).drop(times), key, "left")
    return rows.join(heavy, key).unionByName(light)


def _forest(batches):
    """Replace the links of a partition by one from each node to the least node it reaches."""
    parent: dict = {}

    def root(x):
        top = x
        while parent.get(top, top) != top:
            top = parent[top]
        while parent.get(x, x) != top:
            parent[x], x = top, parent[x]
        return top

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    if parent:
        nodes = list(parent)
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip((nodes, [root(x) for x in nodes]), schema)], schema.names)


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (two columns of one type) with the least node they reach.

    Returns (node, root) for every linked node but the roots.  Each round links the
    roots that a node still has to the least of them and shortens all paths, until
    every node has one root that has none itself.
    """
    a, b = links.columns
    kind = links.schema[a].dataType.simpleString()
    schema = f"node {kind}, root {kind}"
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = stored(edges.mapInArrow(_forest, schema))
    while True:
        least = edges.groupBy("node").agg(F.min("root").alias("least"), F.max("root").alias("most"))
        least = stored(least)
        above = least.select(F.col("node").alias("least"), F.col("least").alias("next"))
        open_nodes = least.where("least <> most").limit(1).count() or least.join(above, "least", "left_semi").limit(1).count()
        if not open_nodes:
            return least.select("node", F.col("least").alias("root"))
        joined = edges.join(least, "node").select("node", "root", "least")
        merged = joined.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        shorter = least.join(above, "least", "left").select("node", F.coalesce("next", "least").alias("root"))
        edges = stored(merged.union(shorter).distinct().mapInArrow(_forest, schema))
