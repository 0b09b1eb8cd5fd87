"""Running token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes is reduced to sums and committed under its name.  Totals are
the sum over all committed batches, so a batch costs as much as its changes, not
as the corpus.  Committing a name again changes nothing.
"""

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.tokens import encode_column

GROUP = ["source", "lang", "tokenizer"]
DELTA_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def inserts(docs: DataFrame) -> DataFrame:
    """Changes that add all rows of ``docs``."""
    return docs.select("text", "source", "lang", F.lit(1).alias("sign"))


def deletes(docs: DataFrame) -> DataFrame:
    """Changes that take all rows of ``docs`` out again; they must hold the text that was counted."""
    return docs.select("text", "source", "lang", F.lit(-1).alias("sign"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that put the rows of ``new`` in the place of those of ``old``."""
    return deletes(old).union(inserts(new))


def count_changes(changes: DataFrame, rank_file: str, tokenizer: str) -> DataFrame:
    """Signed sums of documents and tokens; a null text is a document of no tokens, a null source or language a group."""

    def count(batches):
        for batch in batches:
            tokens = np.zeros(batch.num_rows, np.int64)
            for first, _, offsets in encode_column(batch.column(0), rank_file):
                tokens[first : first + len(offsets) - 1] = np.diff(offsets)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(tokens)], ["source", "lang", "sign", "tokens"])

    rows = changes.select(*(F.col(c).cast("string") for c in ("text", "source", "lang")), F.col("sign").cast("long"))
    counted = rows.mapInArrow(count, "source string, lang string, sign long, tokens long")
    return counted.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("tokens")).alias("n_tokens")
    )


class TokenLedger:
    """Committed batches of signed sums below a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.paths = spark.sparkContext._jvm.org.apache.hadoop.fs
        self.files = self.paths.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commit_path(self, batch: str):
        return self.paths.Path(f"{self.folder}/commits/{batch}")

    def commit(self, batch: str, deltas: DataFrame) -> bool:
        """Add a batch unless one of that name is committed; tell whether it was added.

        The sums are written to a folder of their own first, then its name to a file
        of its own.  Moving that file to the batch's name is what makes the sums
        count, so a run that is broken off anywhere leaves the totals as they were
        and can be repeated, and of two runs one wins.
        """
        if self.files.exists(self._commit_path(batch)):
            return False
        name = uuid.uuid4().hex
        deltas.write.parquet(f"{self.folder}/deltas/{name}")
        note = self.paths.Path(f"{self.folder}/deltas/{name}.name")
        out = self.files.create(note, False)
        out.write(bytearray(name.encode()))
        out.close()
        self.files.mkdirs(self._commit_path(batch).getParent())
        try:
            self._move(note, self._commit_path(batch))
        except Exception:
            if self.files.exists(self._commit_path(batch)):
                return False
            raise
        return True

    def _move(self, source, target) -> None:
        """Rename a file; fails if the target exists."""
        gateway = self.spark.sparkContext._gateway
        context = self.paths.FileContext.getFileContext(source.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        context.rename(source, target, gateway.new_array(gateway.jvm.org.apache.hadoop.fs.Options.Rename, 0))

    def totals(self) -> DataFrame:
        """Documents and tokens of every group that isn't empty by now."""
        commits = self.paths.Path(f"{self.folder}/commits")
        names = [r.value for r in self.spark.read.text(f"{self.folder}/commits").collect()] if self.files.exists(commits) else []
        if not names:
            return self.spark.createDataFrame([], DELTA_SCHEMA)
        deltas = self.spark.read.schema(DELTA_SCHEMA).parquet(*(f"{self.folder}/deltas/{n}" for n in names))
        sums = deltas.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return sums.where("n_docs <> 0 or n_tokens <> 0")
