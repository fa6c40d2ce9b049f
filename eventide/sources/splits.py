"""Seeded split sequences: N reproducible integer streams, read and resumed by position.

Split ``i`` is one endless ``java.util.Random`` sequence; a record is
``(split_idx, seq, number)`` where ``seq`` is the position in the split. The
number at a position is computed directly (see :mod:`eventide.functions.lcg`),
so any set of positions can be produced in parallel and in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.lcg import next_int_at

DEFAULT_SPLITS = 1024


def split_ids(splits: DataFrame, n_splits: int = DEFAULT_SPLITS) -> DataFrame:
    """Distinct split numbers of the splits table below ``n_splits``: at most ``n_splits`` rows."""
    return (splits.select("split_idx")
            .where(F.col("split_idx").between(0, n_splits - 1)).distinct())


def seeded_splits(spark: SparkSession, splits: DataFrame, n_splits: int = DEFAULT_SPLITS,
                  count: int = 1000, seed: Column | None = None) -> DataFrame:
    """Positions ``0..count-1`` of every listed split below ``n_splits``.

    The split is seeded with its own number unless ``seed`` names another
    column of ``splits``. Rows come from ``spark.range`` spread over the
    default parallelism, not from one task per split, so a split's work is
    split too.
    """
    ids = spark.range(0, n_splits * count).select(
        F.call_function("div", F.col("id"), F.lit(count)).cast("int").alias("split_idx"),
        (F.col("id") % F.lit(count)).alias("seq"))
    if seed is None:
        kept = ids.join(split_ids(splits, n_splits), "split_idx", "left_semi")
        return kept.select("split_idx", "seq",
                           next_int_at(F.col("split_idx"), F.col("seq")).alias("number"))
    seeds = splits.select("split_idx", seed.alias("__seed"))
    kept = ids.join(seeds, "split_idx")
    return kept.select("split_idx", "seq", next_int_at(F.col("__seed"), F.col("seq"))
                       .alias("number"))


def seeded_splits_stream(spark: SparkSession, splits: DataFrame,
                         n_splits: int = DEFAULT_SPLITS, rows_per_batch: int | None = None,
                         rows_per_second: int | None = None) -> DataFrame:
    """:func:`seeded_splits` without end, as a stream interleaving all splits.

    Stream row ``v`` is position ``v div n_splits`` of split ``v mod n_splits``.
    The source's offset is stored in the query checkpoint, so after a restart
    every split continues from its position without gap or repeat. Pass
    ``rows_per_batch`` for fixed batches or ``rows_per_second`` for a throttled
    stream.
    """
    if rows_per_batch:
        source = (spark.readStream.format("rate-micro-batch")
                  .option("rowsPerBatch", rows_per_batch).load())
    else:
        source = (spark.readStream.format("rate")
                  .option("rowsPerSecond", rows_per_second or n_splits).load())
    v = F.col("value")
    rows = source.select((v % F.lit(n_splits)).cast("int").alias("split_idx"),
                         F.call_function("div", v, F.lit(n_splits)).alias("seq"))
    kept = rows.join(split_ids(splits, n_splits), "split_idx", "left_semi")
    return kept.select("split_idx", "seq", next_int_at("split_idx", "seq").alias("number"))


def last_completed_checkpoints(checkpoints: DataFrame, before=None) -> DataFrame:
    """Per split, the completed checkpoint with the latest ``completed_at``.

    One marked completed without a completion time counts as the earliest.

    Ties go to the larger position, then the larger checkpoint id. With
    ``before``, only checkpoints completed at or before that instant count.
    One row per split: ``split_idx, checkpoint_id, position, completed_at``.
    """
    done = checkpoints.where(F.col("status") == "completed")
    if before is not None:
        done = done.where(F.col("completed_at") <= before)
    best = F.max_by(F.struct("checkpoint_id", "position", "completed_at"),
                    F.struct("completed_at", "position", "checkpoint_id"))
    return (done.groupBy("split_idx").agg(best.alias("b"))
            .select("split_idx", "b.checkpoint_id", "b.position", "b.completed_at"))


def resume_splits(spark: SparkSession, checkpoints: DataFrame, splits: DataFrame,
                  n: int = 100) -> DataFrame:
    """Positions ``p..p+n-1`` of each split after its last completed checkpoint at ``p``.

    Numbers come from each split's own seed in the splits table. Splits without
    a completed checkpoint give no rows.
    """
    last = last_completed_checkpoints(checkpoints)
    seeds = splits.select("split_idx", "seed")
    starts = last.join(seeds, "split_idx")
    rows = starts.select("split_idx", "checkpoint_id", "seed",
                         F.explode(F.sequence(F.col("position"),
                                              F.col("position") + F.lit(n - 1))).alias("seq"))
    return rows.select("split_idx", "checkpoint_id", "seq",
                       next_int_at("seed", "seq").alias("number"))


def dense_positions(ranges: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Every position ``seq`` from ``first`` to ``last`` of each row of ``ranges``, with its other columns.

    A range is first cut into blocks, which are spread over the cluster, so
    that one very long split is the work of many tasks.
    """
    partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in ranges.columns if c not in ("first", "last")]
    begins = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last", F.lit(block)))
    blocks = ranges.select(*others, "last", F.explode(begins).alias("__at")).repartition(partitions, *others, "__at")
    return blocks.select(*others, F.explode(F.sequence(
        "__at", F.least(F.col("last"), F.col("__at") + F.lit(block - 1)))).alias("seq"))
