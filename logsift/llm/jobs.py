"""Jobs over the tables of a text corpus, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label)
as Parquet.  The token vocabulary is
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.binpack import pack_windows
from logsift.llm.compression import compression_rules
from logsift.llm.decontaminate import find_leaks
from logsift.llm.divergence import source_divergence
from logsift.llm.jaccard import similar_components
from logsift.llm.language import identify_languages, train_language_model
from logsift.llm.licenses import scan_licenses
from logsift.llm.line_quality import score_quality, train_line_model
from logsift.llm.packing import pack_similar
from logsift.llm.suffixes import remove_repeats
from logsift.llm.token_counts import TokenLedger, count_changes, inserts
from logsift.llm.vector_codes import encode_vectors, train_codebooks
from logsift.llm.vector_links import link_vectors
from logsift.session import run_folder, ship_package

VOCABULARY = "byte_bpe_50k"


def rank_file() -> str:
    """The vocabulary's rank file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{VOCABULARY}.tiktoken")


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the tables; the tasks that work on it can import this package.

    Texts are far longer than Spark's usual 10,000 rows a batch are made for.  Unless
    the session has a number of its own, tasks get 2,000 rows at once, which leaves an
    executor some hundred megabytes more.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, "2000")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(column: str, of: int):
    """A fixed, even split of ids: the CRC-32 of the id as text, modulo ``of``."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % of, F.lit(-1))


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and ordered into windows of 2048 tokens with similar ones."""
    return pack_similar(table(spark, data_dir, "documents"), rank_file())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from learning."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = train_line_model(docs, labels.where(_remainder("doc_id", 3) != 1))
    scores = score_quality(docs, model)
    return scores.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted", "n_lines", "n_bad_lines")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(table(spark, data_dir, "documents"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of 2048 token ids for a trainer."""
    return pack_windows(table(spark, data_dir, "documents"), rank_file())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the corpus by source and language, as the first batch of a new ledger."""
    ledger = TokenLedger(spark, run_folder(spark, "token_totals"))
    ledger.commit("documents", count_changes(inserts(table(spark, data_dir, "documents")), rank_file(), VOCABULARY))
    return ledger.totals()


def text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and compression verdict of every document."""
    return compression_rules(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return similar_components(table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    docs = table(spark, data_dir, "documents")
    model = train_language_model(docs.where(_remainder("doc_id", 5) != 0))
    found = identify_languages(docs, model)
    return found.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "spans")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    found = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc.doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256).alias("kept_sha256")
    )


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all vectors with the same label."""
    return link_vectors(table(spark, data_dir, "embeddings"))


def word_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of the sources of each language differ."""
    return source_divergence(table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors compressed to eight bytes, with what that loses."""
    vectors = table(spark, data_dir, "embeddings")
    return encode_vectors(vectors, train_codebooks(vectors))
