"""Stream sinks that survive restarts: per-batch table writes and text lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.streaming.batches import BATCH_COLUMN, read_batches, write_batch

CHECKPOINT_INTERVAL = "10 seconds"


def start_recoverable_write(stream: DataFrame, out: str, checkpoint: str, *,
                            trigger: dict | None = None, fmt: str = "parquet",
                            lines: str | None = None,
                            prepare: Callable[[DataFrame], DataFrame] | None = None,
                            after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Write a stream to a table so that a restart neither loses nor repeats rows.

    Each micro-batch overwrites the folder of its batch id; the checkpoint
    records which batches are committed. After a failure the query restarts
    from the checkpoint and replays the uncommitted batch with the same id and
    rows, replacing its partial output. With ``lines``, the column ``line`` is
    also written there as text, in the same way. ``prepare`` may first do what
    only a table can, such as an aggregate over the batch.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if prepare is not None:
            batch = prepare(batch)
        write_batch(batch, out, batch_id, fmt)
        if lines:
            write_batch(batch.select(F.col("line").alias("value")), lines, batch_id, "text")
        if after_write is not None:
            after_write(batch_id)

    trigger = trigger or {"processingTime": CHECKPOINT_INTERVAL}
    return (stream.writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_written(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """The rows a recoverable write produced, without the batch id column."""
    return read_batches(spark, out, fmt).drop(BATCH_COLUMN)


def start_line_sink(stream: DataFrame, out: str, checkpoint: str, column: str = "line", *,
                    trigger: dict | None = None) -> StreamingQuery:
    """Write one text line per record of a stream, exactly once per record."""
    lines = stream.select(F.col(column).cast("string").alias("value"))
    return start_recoverable_write(lines, out, checkpoint, trigger=trigger, fmt="text")


def run_until_done(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query, raising its error if it failed.

    It may take any time; with ``timeout_s`` it is stopped after so many seconds.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
