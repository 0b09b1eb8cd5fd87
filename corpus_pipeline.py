"""From raw documents to packed training windows, in stages that each rewrite the corpus.

Every stage gets the documents that the stage before it wrote, and all but the
last return documents with the same columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.decontaminate import find_leaks
from logsift.llm.jaccard import similar_components
from logsift.llm.jobs import rank_file, table
from logsift.llm.line_quality import quality_of, train_line_model
from logsift.llm.packing import pack_similar
from logsift.llm.suffixes import remove_repeats
from logsift.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model, learnt from the labelled ones, scores below one half."""
    model = train_line_model(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality_of(F.col("text"), model) >= 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the least id if any has one.

    Ids may be null or repeat, so rows are told apart by their place in the files that hold them.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), place.alias("row_key"))
    found = similar_components(rows.select(F.col("row_key").alias("doc_id"), "doc.text"))
    groups = found.select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    ids = rows.select("row_key", "doc.doc_id")
    kept = groups.join(ids, "row_key").groupBy("component_id").agg(F.min(order)["row_key"].alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").select("doc.*")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur twice; a character cut in half goes too."""
    found = remove_repeats(docs, as_text=True).select(
        "doc", F.when(F.col("rest.n_removed") == 0, F.col("doc.text")).otherwise(F.col("rest.kept")).alias("text")
    )
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions, also with other numbers or names."""
    leaks = find_leaks(docs, table(spark, sf_dir, "benchmark")).select("text_key").distinct()
    key = F.unhex(F.md5(F.col("text").cast("binary")))
    return docs.join(leaks, key == leaks["text_key"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill windows of 2048 tokens with similar documents."""
    return pack_similar(docs, rank_file())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_strings", cut_repeated_strings),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read back."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
