"""Table locations and batch/stream readers with declared schemas.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a folder of files).  Readers never infer a schema.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.schemas import LANDING_SCHEMA, LOG_SCHEMA, RULE_SCHEMA

LOG_TABLE = "syslog_events"
SESSION_TABLE = "session_log"
RULE_TABLE = "watch_rules"
LANDING_TABLE = "log_landing"


# A stream that starts on a backlog takes it in batches of about this size.
BATCH_BYTES = 512 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def _file_stream(spark: SparkSession, max_files_per_trigger: int | None):
    """A stream reader whose batches are limited by files, if given, else by ``BATCH_BYTES``."""
    if max_files_per_trigger:
        return spark.readStream.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)


def _read_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger=None) -> DataFrame:
    """Stream the files of table ``name``.

    New files that appear later are picked up as new micro-batches.  A table
    stored as a single file is streamed from its folder with a file name
    filter, since file streams watch folders; being one file, each of its
    micro-batches would be a single busy task, so it is spread round-robin
    over the cores (the streaming form of ``spread``).  A folder of files is
    left as it is.
    """
    path = table_path(data_dir, name)
    reader = _file_stream(spark, max_files_per_trigger).schema(schema)
    if _is_file(spark, path):
        parent, base = posixpath.split(path)
        stream = reader.option("pathGlobFilter", base).parquet(parent)
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.isFile(hpath))


def spread(df: DataFrame) -> DataFrame:
    """Spread a heavily under-split batch scan over the cluster's cores.

    Per-event work here is CPU bound (regexes, rule tests).  A table stored
    as a few large row groups scans as a few busy tasks, leaving most cores
    idle; a round-robin repartition then spreads it over all of them.  Scans
    with at most half as many splits as cores are spread.  (A split count
    overstates the real parallelism: a file holding one row group is cut
    into several splits of which only one reads rows.)  Anything larger
    already keeps the cluster busy and is not worth a shuffle; a large
    table is returned unchanged.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= want:
        return df.repartition(want)
    return df


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event table, every row as stored (copies, NULLs, bad bytes)."""
    return spread(_read(spark, data_dir, LOG_TABLE, LOG_SCHEMA))


def read_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of whole login sessions, in the form of the raw event table."""
    return spread(_read(spark, data_dir, SESSION_TABLE, LOG_SCHEMA))


def read_log_stream(spark: SparkSession, data_dir: str, max_files_per_trigger=None) -> DataFrame:
    """The raw event table as a stream of files, same schema as ``read_log``."""
    return _read_stream(spark, data_dir, LOG_TABLE, LOG_SCHEMA, max_files_per_trigger)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist rule table, values unchanged."""
    return _read(spark, data_dir, RULE_TABLE, RULE_SCHEMA)


def read_rules_json(spark: SparkSession, path: str) -> DataFrame:
    """Watchlist rules from JSON-lines files, one rule object per line."""
    return spark.read.schema(RULE_SCHEMA).option("mode", "FAILFAST").json(path)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed log-file lines, one row per (file, line)."""
    return spread(_read(spark, data_dir, LANDING_TABLE, LANDING_SCHEMA))


def read_landing_stream(spark: SparkSession, data_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Landed log-file lines as a stream of files."""
    return _read_stream(spark, data_dir, LANDING_TABLE, LANDING_SCHEMA, max_files_per_trigger)


def _landing_lines(files: DataFrame) -> DataFrame:
    """Whole files (path, modification time, text) to one row per line."""
    text = F.col("value")
    # One final newline ends the last line; it does not start an empty one.
    lines = F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(text, r"\n\z", ""), "\n")
    )
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.posexplode(lines).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line", "file_modified")


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines files as landing rows (file_name, line_no, line, file_modified).

    Each file is read whole by one task, which numbers its lines; relays roll
    their files at a bounded size, so a file always fits one task.  Line
    ends are ``\\n``; a ``\\r`` before it stays in the line.
    """
    return _landing_lines(spark.read.text(path, wholetext=True))


def read_landing_files_stream(spark: SparkSession, path: str, max_files_per_trigger=None) -> DataFrame:
    """New landed files in ``path`` as a stream of landing rows."""
    return _landing_lines(_file_stream(spark, max_files_per_trigger).text(path, wholetext=True))
