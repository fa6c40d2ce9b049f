"""Gap-based sessions per key, exact and parallel under key skew.

Within a key, events sorted by instant stay in one session while each gap to
the previous event is under ``gap``; a gap of ``gap`` or more starts a new
session, so windows ``[first, last + gap)`` that only touch stay apart. With
``merge_touching=True`` a new session starts only when the gap exceeds
``gap`` (Spark's ``session_window`` rule).

Windows per key mark where sessions start, and one shuffle moves the events.
If a key has too many events for one task, the instant axis is cut into chunks
(see :mod:`eventide.operators.scan`), and the same step runs twice:

1. Per ``(key, chunk)``, events become sessions, as if no other chunk existed.
2. Sessions closer than one gap to another chunk are joined per key: at most two
   for each ``(key, chunk)``. All others are complete and pass through.

Each event is read, shuffled and sorted once, whatever the number of chunks.
A key holding a large share of all events is spread over as many tasks as it
has chunks, unlike ``session_window``, whose merge step sorts a key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.keys import epoch_millis
from eventide.operators import scan

# Aggregate kinds and how a session's pieces are combined.
KINDS = ("count", "min", "max", "values", "distinct_values")


def _of_events(kind: str, c: str) -> Column:
    """An aggregate of the events of a session; lists stay as they come."""
    if kind == "count":
        return F.count(F.lit(1))
    if kind == "values":
        return F.collect_list(c)
    if kind == "distinct_values":
        return F.collect_set(c)
    return F.min(c) if kind == "min" else F.max(c)


def _of_pieces(kind: str, c: str) -> Column:
    """An aggregate of a session from those of its pieces; lists become a list of lists."""
    if kind == "count":
        return F.sum(c)
    if kind.endswith("values"):
        return F.collect_list(c)
    return F.min(c) if kind == "min" else F.max(c)


def _joined(rows: DataFrame, by: list[str], gap_ms: int, merge_touching: bool,
            aggregates: dict[str, Column]) -> DataFrame:
    """Join the spans ``__ms`` to ``__last`` that share ``by`` and lie less than a gap apart.

    A session's aggregates are read off its first row. The rows are sorted by then, so this
    costs one more pass, whereas grouping them into lists would sort them twice again.
    """
    within = Window.partitionBy(*by).orderBy("__ms")
    rows = rows.withColumn("__reached", F.max("__last").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    gap = F.col("__ms") - F.col("__reached")
    first = F.col("__reached").isNull() | ((gap > gap_ms) if merge_touching else (gap >= max(gap_ms, 1)))
    rows = rows.withColumn("__first", first).withColumn("__start", F.max(F.when(first, F.col("__ms"))).over(
        within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    session = Window.partitionBy(*by, "__start")
    found = {"__last": F.max("__last")} | aggregates
    return (rows.select(*by, "__ms", "__first", *[c.over(session).alias(name) for name, c in found.items()])
            .where("__first").drop("__first"))


def _spread(rows: DataFrame, by: list[str], count: int) -> DataFrame:
    """Deal about ``count`` rows to four tasks for each ``scan.ROWS_PER_CHUNK``, so that a task's share stays bounded."""
    tasks = 4 * count // scan.ROWS_PER_CHUNK
    few = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows if few else rows.repartition(tasks, *by)


def _sessions(rows: DataFrame, sizes: DataFrame, aggregates: dict[str, tuple[str, str | None]], gap_ms: int,
              rows_per_chunk: int, merge_touching: bool = False, spans: bool = False, whole: bool = True) -> DataFrame:
    """Sessions of events ``__key, __ms, __last``, or of ``spans`` of events that have the ``aggregates`` already."""
    merged = {name: _of_pieces(kind, name) for name, (kind, _) in aggregates.items()}
    flat = {name: F.array_distinct(F.flatten(name)) if kind == "distinct_values" else F.flatten(name)
            for name, (kind, _) in aggregates.items() if kind.endswith("values")}

    def join_pieces(rows: DataFrame, by: list[str]) -> DataFrame:
        return _joined(rows, by, gap_ms, merge_touching, merged).withColumns(flat)

    def join_first(rows: DataFrame, by: list[str]) -> DataFrame:
        if spans:
            return join_pieces(rows, by)
        return _joined(rows, by, gap_ms, merge_touching, {name: _of_events(*a) for name, a in aggregates.items()})

    groups = scan.large_key_groups(sizes, ["__key"], rows_per_chunk)
    if groups:
        starts = scan.chunk_starts(sizes, "__ms", rows_per_chunk)
        large = scan.in_groups(["__key"], groups)

        def chunk(df: DataFrame, name: str, position: Column) -> DataFrame:
            return scan.add_chunk(df, name, F.when(large, position), starts)

        rows = chunk(rows, "__chunk", F.col("__ms"))
        if spans:
            rows = chunk(rows, "__to", F.col("__last"))
            # One that reaches into later chunks joins what it meets there, but counts once.
            rows = rows.withColumn("__in", F.explode(F.sequence("__chunk", "__to")))
            rows = rows.withColumns({name: F.when(F.col("__in") == F.col("__chunk"), F.col(name)) for name in aggregates}
                                    | {"__chunk": F.col("__in")})
        count = (len(starts) + 1) * rows_per_chunk
        rows = join_first(_spread(rows, ["__key", "__chunk"], count), ["__key", "__chunk"])
        if whole:
            rows = chunk(chunk(rows, "__from", F.col("__ms") - gap_ms), "__to", F.col("__last") + gap_ms)
            inside = F.when(F.col("__from") == F.col("__to"), F.col("__ms"))
            rows = join_pieces(_spread(rows.withColumn("__inside", inside), ["__key", "__inside"], count),
                               ["__key", "__inside"])
    else:
        rows = join_first(rows, ["__key"])
    lists = {name: F.sort_array(name) for name, (kind, _) in aggregates.items() if kind.endswith("values")}
    return rows.withColumns(lists).select(
        F.col("__key").alias("key"), F.timestamp_millis("__ms").alias("start"),
        F.timestamp_millis(F.col("__last") + F.lit(gap_ms)).alias("end"), *aggregates)


def sessionize(df: DataFrame, key: str | Column, ts: str | Column, gap_ms: int = 50, *,
               aggregates: dict[str, tuple[str, str | None]] | None = None,
               merge_touching: bool = False,
               rows_per_chunk: int = scan.ROWS_PER_CHUNK,
               sizes: DataFrame | None = None, whole: bool = True) -> DataFrame:
    """One row per session: ``key, start, end`` and the requested aggregates.

    ``ts`` is truncated to whole milliseconds; rows with a null ``ts`` are left
    out. ``aggregates`` maps output names to ``(kind, column)`` with kind one of
    ``count`` (events), ``min``, ``max``, ``values`` (non-null values sorted,
    duplicates kept) or ``distinct_values`` (sorted, distinct); default is
    ``{"count": ("count", None)}``. ``end`` is the last instant plus the gap.

    ``rows_per_chunk`` and ``sizes`` (a table with the columns that ``key`` and
    ``ts`` read) are those of :func:`eventide.operators.scan.with_chunks`.
    Unless ``whole``, a session that reaches over several chunks comes in pieces,
    which :func:`merge_sessions` joins.
    """
    aggregates = aggregates or {"count": ("count", None)}
    for kind, _ in aggregates.values():
        if kind not in KINDS:
            raise ValueError(f"unknown session aggregate {kind!r}")
    k = F.col(key) if isinstance(key, str) else key
    t = F.col(ts) if isinstance(ts, str) else ts
    values = sorted({c for _, c in aggregates.values() if c})

    def instants(events: DataFrame, *columns: str) -> DataFrame:
        return (events.select(k.alias("__key"), epoch_millis(t).alias("__ms"), *columns)
                .where(F.col("__ms").isNotNull()))

    rows = instants(df, *values)
    sizes = rows if sizes is None else instants(sizes)
    return _sessions(rows.withColumn("__last", F.col("__ms")), sizes, aggregates, gap_ms, rows_per_chunk,
                     merge_touching, whole=whole)


def merge_sessions(pieces: DataFrame, gap_ms: int = 50, *,
                   aggregates: dict[str, tuple[str, str | None]] | None = None,
                   rows_per_chunk: int = scan.ROWS_PER_CHUNK) -> DataFrame:
    """Join sessions of one key that lie less than ``gap_ms`` apart, as if made from all their events.

    ``pieces`` are results of :func:`sessionize` with the same gap and
    ``aggregates``, of any parts of the events and in any number. An event on
    its own is a piece that ends one gap after its instant. Only the pieces are
    read, so late events can extend, join or add saved sessions.
    """
    aggregates = aggregates or {"count": ("count", None)}
    rows = pieces.select(F.col("key").alias("__key"), F.unix_millis("start").alias("__ms"),
                         (F.unix_millis("end") - F.lit(gap_ms)).alias("__last"), *aggregates)
    return _sessions(rows, rows, aggregates, gap_ms, rows_per_chunk, spans=True)


def session_changes(saved: DataFrame, merged: DataFrame) -> DataFrame:
    """Every session that starts in either table, with what became of it.

    ``change`` is ``added`` (only in ``merged``), ``removed`` (only in
    ``saved``: it joined an earlier one), ``changed`` (another count) or
    ``same``. The other columns are those of ``merged``, of ``saved`` for a
    removed session. Both tables have ``key, start, end, count`` and more.
    """
    before = saved.select(F.struct("*").alias("s"))
    after = merged.select(F.struct(*saved.columns).alias("m"))
    both = before.join(after, F.col("s.key").eqNullSafe(F.col("m.key")) & (F.col("s.start") == F.col("m.start")),
                       "full_outer")
    change = (F.when(F.col("s").isNull(), "added").when(F.col("m").isNull(), "removed")
              .when(F.col("s.count") != F.col("m.count"), "changed").otherwise("same"))
    return both.select(F.coalesce("m", "s").alias("r"), change.alias("change")).select("r.*", "change")


def session_window_groups(df: DataFrame, key: str, ts: str, gap_ms: int = 50, *,
                          merge_touching: bool = False,
                          aggregates: dict[str, Column] | None = None) -> DataFrame:
    """Sessions with Spark's ``session_window``, the form a stream needs.

    The strict rule is obtained by shrinking the gap by one microsecond, so
    windows that only touch do not overlap, and adding it back to ``end``.
    ``aggregates`` maps output names to aggregate columns.
    """
    aggregates = aggregates or {"count": F.count(F.lit(1))}
    shrink = 0 if merge_touching else 1
    window = F.session_window(F.col(ts), f"{gap_ms * 1000 - shrink} microseconds")
    out = df.groupBy(F.col(key).alias("key"), window.alias("w")).agg(
        *[c.alias(n) for n, c in aggregates.items()])
    end = F.col("w.end") + F.expr(f"INTERVAL {shrink} MICROSECONDS")
    return out.select("key", F.col("w.start").alias("start"), end.alias("end"),
                      *aggregates.keys())
