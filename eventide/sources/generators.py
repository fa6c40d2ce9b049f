"""Reproducible generated inputs: uniform integer tables and streams, periodic ticks.

Each drawn value is a hash of (row number, field name, seed) reduced into the
field's inclusive range, so a row's values depend only on its number: the same
``n`` and ``seed`` give the same rows for any partitioning, a stream yields the
same rows as the table, and a restarted stream continues without gap or repeat.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Inclusive ranges of the statistics job's generated events: 1,000 keys, values 0..1,000,000.
DEFAULT_RANGES = {"bucket": (0, 999), "random": (0, 1_000_000)}
DEFAULT_ROWS = 10_000_000
DEFAULT_SEED = 42


def uniform(seq: Column, field: str, lo: int, hi: int, seed: int) -> Column:
    """Value in ``lo..hi`` drawn from the hash of ``(seq, field, seed)``."""
    h = F.xxhash64(seq, F.lit(field), F.lit(seed))
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("long")


def draw_fields(df: DataFrame, seq: str, ranges: dict[str, tuple[int, int]],
                seed: int) -> DataFrame:
    s = F.col(seq).cast("long")
    return df.select(s.alias("seq"),
                     *[uniform(s, name, lo, hi, seed).alias(name)
                       for name, (lo, hi) in ranges.items()])


def generate_table(spark: SparkSession, n: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED,
                   ranges: dict[str, tuple[int, int]] | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Bounded table ``seq, <field>...`` with ``seq`` 0..n-1 and uniform fields."""
    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    return draw_fields(ids, "id", ranges or DEFAULT_RANGES, seed)


def generate_stream(spark: SparkSession, rows_per_second: int = 5, seed: int = DEFAULT_SEED,
                    ranges: dict[str, tuple[int, int]] | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """The same rows as :func:`generate_table`, without end, throttled by the rate source.

    The rate source numbers its rows 0, 1, 2, ... and records its position in
    the query checkpoint, so a restart continues where the last run stopped.
    """
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if num_partitions:
        reader = reader.option("numPartitions", num_partitions)
    return draw_fields(reader.load(), "value", ranges or DEFAULT_RANGES, seed)


def generate_batches(spark: SparkSession, rows_per_batch: int, seed: int = DEFAULT_SEED,
                     ranges: dict[str, tuple[int, int]] | None = None,
                     start: datetime | None = None) -> DataFrame:
    """:func:`generate_stream` in fixed batches (``rate-micro-batch``), for replayable runs."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
    if start is not None:
        reader = reader.option("startTimestamp", int(start.timestamp() * 1000))
    return draw_fields(reader.load(), "value", ranges or DEFAULT_RANGES, seed)


DEFAULT_TICK_START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def periodic_ticks(spark: SparkSession, start: datetime | int = DEFAULT_TICK_START,
                   interval_ms: int = 10, n: int = 1000) -> DataFrame:
    """``seq, ts``: one instant every ``interval_ms`` from ``start``, ``n`` rows.

    ``start`` is a zoned datetime or epoch milliseconds.
    """
    start_ms = start if isinstance(start, int) else int(start.timestamp() * 1000)
    ids = spark.range(0, n)
    return ids.select(F.col("id").alias("seq"),
                      F.timestamp_millis(F.lit(start_ms) + F.col("id") * F.lit(interval_ms))
                      .alias("ts"))
