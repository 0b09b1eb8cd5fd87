"""Running streams into checkpointed, restart-safe sinks.

Multi-output and display-while-writing jobs use ``foreachBatch`` with an
idempotent write: each micro-batch replaces its own ``batch_id=N`` folder of
each output, so a batch replayed after a failure or restart overwrites what
it wrote before instead of adding to it.  Single-output jobs use Spark's file
sink, which is exactly-once through its metadata log.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

DEFAULT_INTERVAL = "400 milliseconds"


def trigger_kwargs(trigger: str | None) -> dict:
    """``None`` runs until the input is exhausted; else a processing-time interval."""
    if trigger is None:
        return {"availableNow": True}
    return {"processingTime": trigger}


def show_first(rows: DataFrame, n: int = 10, label: str = "") -> None:
    """Print the first ``n`` rows of a micro-batch (display only)."""
    head = rows.limit(n).collect()
    if label:
        print(label)
    for row in head:
        print("\t".join("null" if v is None else str(v) for v in row))


def write_batch(rows: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Replace the folder of one micro-batch below ``root``."""
    rows.write.mode("overwrite").format(fmt).save(f"{root}/batch_id={batch_id}")


def start_foreach(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = DEFAULT_INTERVAL,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch, batch_id)`` per micro-batch."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger_kwargs(trigger)).start()


def start_files(
    stream: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_INTERVAL, fmt: str = "parquet"
) -> StreamingQuery:
    """Start ``stream`` into an exactly-once file sink at ``path``."""
    return (
        stream.writeStream.format(fmt)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(trigger))
        .start(path)
    )


def persisted(batch: DataFrame):
    """Context manager: cache a micro-batch while several outputs read it."""
    from contextlib import contextmanager

    @contextmanager
    def _ctx():
        batch.persist()
        try:
            yield batch
        finally:
            batch.unpersist()

    return _ctx()
