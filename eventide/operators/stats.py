"""Keyed count, min and max: final, running, resumed from a snapshot, and merged.

The statistics record is ``bucket STRING, count BIGINT, min BIGINT, max BIGINT``
keyed by ``'bucket-' + bucket``. ``count`` counts rows, ``min`` and ``max`` skip
null values, and a null bucket is one group with a null key. ``max_mode``
selects a true maximum (``"true"``) or the value of the key's most recent row
with a value (``"latest"``), which is what the original job printed as max.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.keys import prefixed_key
from eventide.operators import scan
from eventide.operators.scan import Measure

MAX_MODES = ("true", "latest")


def _check_mode(max_mode: str) -> None:
    if max_mode not in MAX_MODES:
        raise ValueError(f"max_mode must be one of {MAX_MODES}, not {max_mode!r}")


def with_key(df: DataFrame, bucket: str = "bucket", prefix: str = "bucket-",
             out: str = "key") -> DataFrame:
    """Add the text key ``prefix + bucket`` (null for a null bucket)."""
    return df.withColumn(out, prefixed_key(bucket, prefix))


def keyed_stats(df: DataFrame, bucket: str = "bucket", value: str = "random", *,
                order: str = "seq", max_mode: str = "true", prefix: str = "bucket-",
                key_is_text: bool = False) -> DataFrame:
    """Final count, min and max per key: the state a bounded run ends with.

    One partial aggregate per task and one small shuffle of a row per key per
    task, so a hot key costs no more than a cold one.
    """
    _check_mode(max_mode)
    v = F.col(value)
    top = F.max(v) if max_mode == "true" else F.max_by(v, F.when(v.isNotNull(), F.col(order)))
    key = F.col(bucket) if key_is_text else prefixed_key(bucket, prefix)
    return (df.groupBy(key.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("count"), F.min(v).alias("min"), top.alias("max")))


def group_values(df: DataFrame, bucket: str = "bucket", value: str = "random", *,
                 prefix: str = "bucket-") -> DataFrame:
    """Each key's non-null values as one sorted list, duplicates kept.

    Rows are first counted per ``(key, value)``: that shuffle is hashed on both
    columns, so a hot key is spread over many tasks and repeats of a value
    travel as one row. What one task then collects per key is bounded by the
    number of distinct values rather than by the key's row count; the counts
    become repeats again only in the key's output row. A key whose values are
    all null gets an empty list.
    """
    v = F.col(value)
    counted = (df.groupBy(prefixed_key(bucket, prefix).alias("bucket"), v.alias("__v"))
               .agg(F.count(F.lit(1)).alias("__n")))
    pairs = F.sort_array(F.collect_list(
        F.when(F.col("__v").isNotNull(), F.struct("__v", F.col("__n").cast("int").alias("__n")))))
    return counted.groupBy("bucket").agg(pairs.alias("__pairs")).select(
        "bucket",
        F.flatten(F.transform("__pairs", lambda p: F.array_repeat(p["__v"], p["__n"])))
        .alias("values"))


def running_stats(df: DataFrame, bucket: str = "bucket", value: str = "random", *,
                  order: str = "seq", max_mode: str = "true", prefix: str = "bucket-",
                  ties: tuple[str, ...] = (), keep: tuple[str, ...] = (), seed: DataFrame | None = None,
                  rows_per_chunk: int = scan.ROWS_PER_CHUNK,
                  key_is_text: bool = False) -> DataFrame:
    """Each row with its key's count, min and max up to and including it in ``order``.

    Rows with equal ``order`` follow each other by the columns ``ties``.

    ``seed`` is a statistics table (``bucket, count, min, max``) holding each
    key's state before the first row; a key absent from it starts empty and a
    key only in it emits nothing. The output keeps ``order``, the text key as
    ``bucket``, ``value``, ``ties`` and ``keep``, and adds ``count``, ``min`` and ``max``.
    """
    _check_mode(max_mode)
    keyed = df.select(F.col(order), (F.col(bucket) if key_is_text
                                     else prefixed_key(bucket, prefix)).alias("bucket"),
                      value, *[c for c in (*ties, *keep) if c != value])
    top = "max" if max_mode == "true" else "latest"
    measures = [Measure("count", "count"), Measure("min", "min", value),
                Measure("max", top, value)]
    seeded = None
    if seed is not None:
        seeded = seed.select("bucket", "count", "min", "max")
    return scan.running(keyed, ["bucket"], order, measures, frame="rows", ties=ties, seed=seeded,
                        rows_per_chunk=rows_per_chunk)


def cut_of(snapshot: DataFrame) -> Column:
    """The snapshot's cut position as a scalar subquery (largest ``cut_seq``).

    Rows of the event table before the cut are already inside the snapshot.
    """
    return snapshot.select(F.max("cut_seq")).scalar()


def resume_from_snapshot(events: DataFrame, snapshot: DataFrame, *, order: str = "seq",
                         bucket: str = "bucket", value: str = "random",
                         max_mode: str = "true", cut: Column | None = None,
                         rows_per_chunk: int = scan.ROWS_PER_CHUNK) -> DataFrame:
    """Running statistics of the events at or after the snapshot's cut, seeded by it."""
    cut = cut if cut is not None else cut_of(snapshot)
    live = events.where(F.col(order) >= cut)
    return running_stats(live, bucket, value, order=order, max_mode=max_mode,
                         seed=snapshot, rows_per_chunk=rows_per_chunk)


def merge_stats(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two statistics tables per key: counts add, min of mins, max of maxes.

    A full outer join on the key; a side that lacks a key is ignored. Both sides
    hold one row per key, so the join never multiplies rows.
    """
    a, b = left.alias("a"), right.alias("b")
    joined = a.join(b, F.col("a.bucket").eqNullSafe(F.col("b.bucket")), "full_outer")
    return joined.select(
        F.coalesce("a.bucket", "b.bucket").alias("bucket"),
        (F.coalesce("a.count", F.lit(0)) + F.coalesce("b.count", F.lit(0))).cast("long")
        .alias("count"),
        F.least("a.min", "b.min").alias("min"),
        F.greatest("a.max", "b.max").alias("max"))
