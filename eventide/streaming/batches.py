"""Idempotent micro-batch output and per-key state kept as versioned tables.

``foreachBatch`` may run a batch again after a failure, with the same batch id
and the same rows. Everything a batch writes therefore goes to a folder named
by its batch id and is overwritten, never appended: a replayed batch replaces
its earlier, possibly partial, output. Per-key state follows the same rule:
batch ``N`` reads the state version written by batch ``N - 1`` and writes
version ``N``, so a replay of ``N`` starts from the same state again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Overwrite the batch's own folder below ``root``."""
    df.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Everything written below ``root``, one folder per batch, with a ``batch_id`` column."""
    return spark.read.format(fmt).load(root)


def read_version(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The state version written by ``batch_id``, or None if that batch wrote none."""
    try:
        return spark.read.parquet(batch_path(root, batch_id))
    except AnalysisException:
        return None


def previous_state(spark: SparkSession, root: str, batch_id: int,
                   initial: Callable[[], DataFrame]) -> DataFrame:
    """State before batch ``batch_id``: version ``batch_id - 1``, or ``initial()`` at the start.

    Batch ids of a query are consecutive and every batch writes a version, so
    a missing earlier version after the first batch means lost state; that is
    an error, never a silent restart from ``initial``.
    """
    if batch_id == 0:
        return initial()
    prev = read_version(spark, root, batch_id - 1)
    if prev is None:
        raise RuntimeError(f"state version {batch_id - 1} missing below {root}")
    return prev


def drop_old_versions(spark: SparkSession, root: str, saved: list[int], keep: int) -> None:
    """Delete the oldest of the versions ``saved`` until ``keep`` are left.

    ``saved`` lists versions that the caller wrote itself, oldest first, and
    loses those deleted. A replayed batch reads the version before its own, so
    two must stay at least.
    """
    if keep < 2:
        raise ValueError(f"at least 2 versions must stay, not {keep}")
    while len(saved) > keep:
        path = spark._jvm.org.apache.hadoop.fs.Path(batch_path(root, saved.pop(0)))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
