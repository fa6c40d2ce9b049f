"""Running aggregates in arrival order that stay parallel under key skew.

``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one task.
That is the best plan while keys are small, and the one used then. A key with more than
``rows_per_chunk`` rows would hold its task up (or not fit), so its rows are
cut into chunks and the same running values come from a two-level prefix scan:

1. Cut the order axis into chunks and aggregate each ``(key, chunk)`` to one
   row (map-side partial aggregation, so only small rows are shuffled).
2. Over those summaries, per key, combine all earlier chunks into a carry-in
   row for each chunk (plus an optional seed state that precedes everything).
3. Put each carry-in row in front of its chunk's data rows and run the
   window over ``(key, chunk)``. A hot key is spread over as many tasks as it
   has chunks, and no join is needed.

Rows per key are counted first, which reads the key columns only. Chunks hold
about equal numbers of rows, wherever those lie on the order axis: they start
at quantiles of the order column, which are found once, and every
``rows_per_chunk`` ranks make a chunk. An outlying position therefore leaves the other chunks as
they are. Keys below the bound (but for the few that share a hash group with a
larger one) stay whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 1 << 20
# Chunk number of seed rows: before every chunk a real order value can fall in.
_SEED_CHUNK = -1
# Quantiles of the order column, from which ranks are interpolated; a power of two.
_QUANTILES = 1024
# Hash groups of keys that are cut into chunks, or left whole, together.
_KEY_GROUPS = 4096

KINDS = ("count", "min", "max", "latest")


@dataclass(frozen=True)
class Measure:
    """One running value: ``kind`` over ``value`` (ignored for ``count``).

    ``count`` counts rows; ``min`` and ``max`` skip nulls; ``latest`` is the
    most recent non-null value in order.
    """

    name: str
    kind: str
    value: str | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown measure kind {self.kind!r}")


def chunk_starts(df: DataFrame, order: str, rows_per_chunk: int) -> list[float]:
    """Values of the column ``order`` that cut ``df`` into chunks of about ``rows_per_chunk`` rows."""
    fractions = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    n, at = df.agg(F.count(order), F.percentile_approx(
        F.col(order).cast("long"), fractions, 10 * _QUANTILES)).first()
    if not n:
        return []
    return np.unique(np.interp(np.arange(rows_per_chunk, n, rows_per_chunk), np.multiply(fractions, n), at)).tolist()


def add_chunk(df: DataFrame, name: str, position: Column, starts: list[float]) -> DataFrame:
    """Add ``name``, the number of the chunk that ``position`` lies in; without one, the first."""
    if not starts:
        return df.withColumn(name, F.lit(0).cast("long"))
    at = f"{name}_at"
    rows = df.withColumn(at, F.coalesce(position.cast("double"), F.lit(float("-inf"))))
    cut = Bucketizer(splits=[float("-inf"), *starts, float("inf")], inputCol=at, outputCol=name)
    return cut.transform(rows).withColumn(name, F.col(name).cast("long")).drop(at)


def _key_group(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_KEY_GROUPS)).cast("int")


def in_groups(keys: list[str], groups: list[int]) -> Column:
    """Whether a row's key is in one of the hash groups."""
    return _key_group(keys).isin(groups)


def large_key_groups(df: DataFrame, keys: list[str], rows_per_chunk: int) -> list[int]:
    """Hash groups of the keys that have more than ``rows_per_chunk`` rows, mostly none.

    Runs one aggregate over the key columns; at most ``_KEY_GROUPS`` numbers come back.
    """
    large = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
             .where(F.col("__n") > rows_per_chunk).select(_key_group(keys).alias("g")).distinct())
    return sorted(r["g"] for r in large.collect())


def with_chunks(df: DataFrame, keys: list[str], order: str, rows_per_chunk: int = ROWS_PER_CHUNK, *,
                sizes: DataFrame | None = None, groups: list[int] | None = None) -> DataFrame:
    """Add ``__chunk``, which never falls as ``order`` rises, to every row.

    Rows with equal order value share a chunk. ``groups`` are the
    :func:`large_key_groups`; only their keys are cut. Where ``df`` comes out of
    a shuffle (deduplicated rows, say), ``sizes`` is a table with the same key
    and order columns before it, so that measuring does not run the shuffle again.
    """
    sizes = df if sizes is None else sizes
    groups = large_key_groups(sizes, keys, rows_per_chunk) if groups is None else groups
    out = add_chunk(df, "__chunk", F.col(order), chunk_starts(sizes, order, rows_per_chunk) if groups else [])
    return out.withColumn("__chunk", F.when(in_groups(keys, groups), F.col("__chunk")).otherwise(0)) if groups else out


def _partial(m: Measure, order: Column) -> Column:
    v = F.col(m.value) if m.value else None
    if m.kind == "count":
        return F.count(F.lit(1))
    if m.kind == "min":
        return F.min(v)
    if m.kind == "max":
        return F.max(v)
    return F.max_by(v, F.when(v.isNotNull(), order))


def _combine(m: Measure, c: str, w) -> Column:
    if m.kind == "count":
        return F.sum(c).over(w)
    if m.kind == "min":
        return F.min(c).over(w)
    if m.kind == "max":
        return F.max(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def running(df: DataFrame, keys: list[str], order: str, measures: list[Measure], *,
            frame: str = "rows", ties: tuple[str, ...] = (), seed: DataFrame | None = None,
            sizes: DataFrame | None = None, rows_per_chunk: int = ROWS_PER_CHUNK,
            drop_copies: bool = False) -> DataFrame:
    """Add running ``measures`` per ``keys`` in ``order`` to every row of ``df``.

    ``frame`` picks which earlier rows a row sees:

    * ``"rows"``: itself and all rows before it; rows with equal order value
      follow each other by the columns ``ties``, nulls first (rows equal in
      these too are taken in some order, so they must be interchangeable);
    * ``"inclusive"``: all rows with order value <= its own;
    * ``"exclusive"``: all rows with order value < its own.

    ``seed`` holds a state per key that precedes all rows: columns ``keys``
    plus one column per measure name holding that measure's seed value (the
    count seed is a row count). Keys only in ``seed`` produce no rows.
    ``order`` must be an integral column without nulls; null keys form one
    group. A count over no rows is 0, the other measures are null.

    ``rows_per_chunk`` and ``sizes`` are those of :func:`with_chunks`.

    With ``drop_copies``, rows of a key with equal order value are copies and one of
    them is returned. They are neighbours here, so no shuffle has to bring them
    together. A running ``count`` would still count each, so it is not allowed then.
    """
    if drop_copies and any(m.kind == "count" for m in measures):
        raise ValueError("copies would be counted; drop them first")
    if frame not in ("rows", "inclusive", "exclusive"):
        raise ValueError(f"unknown frame {frame!r}")
    order_col = F.struct(order, *ties) if ties else F.col(order)
    tmp = {m.name: f"__{m.name}" for m in measures}
    groups = large_key_groups(df if sizes is None else sizes, keys, rows_per_chunk)
    within = [*keys, "__chunk"] if groups else keys
    data = with_chunks(df, keys, order, rows_per_chunk, sizes=sizes, groups=groups) if groups else df

    rows = data.withColumn("__ord", F.col(order).cast("long"))
    for m in measures:
        rows = rows.withColumn(tmp[m.name], F.lit(1).cast("long") if m.kind == "count"
                               else F.col(m.value))
    carry = None
    if seed is not None:
        carry = seed.select(
            *keys, F.lit(_SEED_CHUNK).cast("long").alias("__chunk"), F.lit(None).cast("long").alias("__ord"),
            *[F.col(m.name).cast(rows.schema[tmp[m.name]].dataType).alias(tmp[m.name]) for m in measures])
    if groups:
        summary = data.groupBy(*within).agg(
            (F.min(order) - F.lit(1)).cast("long").alias("__ord"),
            *[_partial(m, order_col).alias(tmp[m.name]) for m in measures])
        before = (Window.partitionBy(*keys).orderBy("__chunk")
                  .rowsBetween(Window.unboundedPreceding, -1))
        carry = ((summary if carry is None else summary.unionByName(carry))
                 .select(*within, "__ord",
                         *[_combine(m, tmp[m.name], before).alias(tmp[m.name]) for m in measures])
                 .where(F.col("__chunk") != F.lit(_SEED_CHUNK)))
    elif carry is not None:
        carry = carry.drop("__chunk")
    if carry is not None:
        rows = rows.withColumn("__carry", F.lit(False)).unionByName(
            carry.withColumn("__carry", F.lit(True)), allowMissingColumns=True)

    spec = Window.partitionBy(*within).orderBy("__ord", *(ties if frame == "rows" else ()))
    if frame == "rows":
        spec = spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elif frame == "inclusive":
        spec = spec.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        spec = spec.rangeBetween(Window.unboundedPreceding, -1)

    out = rows
    for m in measures:
        value = _combine(m, tmp[m.name], spec)
        if m.kind == "count":
            value = F.coalesce(value, F.lit(0).cast("long"))
        out = out.withColumn(m.name, value)
    if drop_copies:
        out = out.withColumn("__before", F.lag("__ord").over(Window.partitionBy(*within).orderBy("__ord")))
        out = out.where(F.col("__before").isNull() | (F.col("__before") != F.col("__ord")))
    if carry is not None:
        out = out.where(~F.col("__carry"))
    return out.drop("__carry", "__before", "__ord", "__chunk", *tmp.values())
