"""Audit-table and processed-table writers (batch)."""

from pyspark.sql import DataFrame, SparkSession

from logsift.schemas import COMMAND_TABLE_COLUMNS, COMMAND_TABLE_SCHEMA, LOGIN_TABLE_COLUMNS, LOGIN_TABLE_SCHEMA


def append_table(rows: DataFrame, columns, target: str, fmt: str = "parquet", jdbc: dict | None = None) -> None:
    """Append ``rows`` to a table, mapping columns by name.

    ``target`` is a path (created when missing) or, with ``fmt="table"``, a
    catalog table name (``saveAsTable`` resolves columns by name).  With
    ``jdbc`` (``url`` plus connection properties) it appends to a database
    table named ``target`` instead; a rerun of the same batch appends again.
    """
    out = rows.select(*columns)
    if jdbc is not None:
        props = {k: v for k, v in jdbc.items() if k != "url"}
        out.write.jdbc(jdbc["url"], target, mode="append", properties=props)
    elif fmt == "table":
        out.write.mode("append").saveAsTable(target)
    else:
        out.write.mode("append").format(fmt).save(target)


def append_login_table(rows: DataFrame, target: str, **kwargs) -> None:
    """Append login rows (session starts, ends, failed logins)."""
    append_table(rows, LOGIN_TABLE_COLUMNS, target, **kwargs)


def append_command_table(rows: DataFrame, target: str, **kwargs) -> None:
    """Append SSH command rows."""
    append_table(rows, COMMAND_TABLE_COLUMNS, target, **kwargs)


def write_apart(rows: DataFrame, by: str, root: str) -> None:
    """Append rows to the tables ``<root>/<by>=<value>``, all of them in one pass over the rows."""
    rows.write.mode("append").partitionBy(by).parquet(root)


def read_login_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOGIN_TABLE_SCHEMA).parquet(path).select(*LOGIN_TABLE_COLUMNS)


def read_command_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMAND_TABLE_SCHEMA).parquet(path).select(*COMMAND_TABLE_COLUMNS)


def write_processed_table(processed: DataFrame, target: str) -> None:
    """Replace the processed events table, partitioned by receive date.

    Overwrite makes reruns idempotent; the date partitioning lets readers
    prune by day.  No repartition before the write: a shuffle by date would
    put a whole day in one task.
    """
    from pyspark.sql import functions as F

    (
        processed.withColumn("received_date", F.to_date(F.col("received_at")))
        .write.mode("overwrite")
        .partitionBy("received_date")
        .parquet(target)
    )
