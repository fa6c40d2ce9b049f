"""Event-time watermarks per source, lateness, and drift between sources.

A source's watermark is the largest event time it has delivered so far minus a
fixed delay (bounded out-of-orderness). A row is late when its event time is
behind the watermark its source had reached before it arrived. Alignment holds
back sources that run more than ``max_drift`` ahead of the slowest source;
here it is reported rather than enforced, as a table of held rows and a
per-source drift summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.keys import floor_div
from eventide.operators import scan
from eventide.operators.scan import Measure


def _micros(delay_ms: int) -> int:
    return int(delay_ms) * 1000


def bounded_watermark(df: DataFrame, *, source: str = "source", ts: str = "event_ts",
                      order: str = "seq", delay_ms: int = 0,
                      rows_per_chunk: int = scan.ROWS_PER_CHUNK) -> DataFrame:
    """Add ``watermark`` and ``is_late`` to every row.

    ``watermark`` = the largest ``ts`` among rows of the same source with a
    smaller ``order``, minus the delay; null when there is none. Rows with a
    null ``ts`` do not advance it; rows with equal ``order`` do not see each
    other. ``is_late`` = ``ts < watermark``, null when either is null.
    """
    rows = df.withColumn("__us", F.unix_micros(F.col(ts)))
    seen = scan.running(rows, [source], order, [Measure("__wm", "max", "__us")],
                        frame="exclusive", rows_per_chunk=rows_per_chunk)
    wm = F.timestamp_micros(F.col("__wm") - F.lit(_micros(delay_ms)))
    return (seen.withColumn("watermark", wm)
            .withColumn("is_late", F.col(ts) < F.col("watermark"))
            .drop("__us", "__wm"))


def late_rows(marked: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Rows marked late by :func:`bounded_watermark`, with ``lateness_ms``."""
    lateness = floor_div(F.unix_micros("watermark") - F.unix_micros(ts), 1000)
    return marked.where(F.col("is_late")).withColumn("lateness_ms", lateness)


def on_time_rows(marked: DataFrame) -> DataFrame:
    """Rows whose ``is_late`` is false or null."""
    return marked.where(~F.coalesce(F.col("is_late"), F.lit(False)))


def _source_watermarks(df: DataFrame, source: str, ts: str, delay_ms: int) -> DataFrame:
    rows = df.where(F.col(source).isNotNull() & F.col(ts).isNotNull())
    return rows, rows.groupBy(source).agg(
        (F.max(ts) - F.expr(f"INTERVAL {_micros(delay_ms)} MICROSECONDS")).alias("watermark"),
        F.count(F.lit(1)).alias("rows"))


def watermark_alignment(df: DataFrame, *, source: str = "source", ts: str = "event_ts",
                        delay_ms: int = 0, max_drift_ms: int = 60_000) -> DataFrame:
    """Rows with ``held`` = event time beyond the group watermark plus ``max_drift``.

    The group watermark is the least final watermark over all sources, a
    scalar subquery over the per-source aggregate (one row per source), so
    no join is needed. Rows with a null source or time are left out.
    """
    rows, per_source = _source_watermarks(df, source, ts, delay_ms)
    group = per_source.select(F.min("watermark")).scalar()
    limit = group + F.expr(f"INTERVAL {_micros(max_drift_ms)} MICROSECONDS")
    return rows.withColumn("held", F.col(ts) > limit)


def source_drift(df: DataFrame, *, source: str = "source", ts: str = "event_ts",
                 delay_ms: int = 0, max_drift_ms: int = 60_000) -> DataFrame:
    """Per source: final watermark, group watermark, drift in ms, held and total rows."""
    rows, per_source = _source_watermarks(df, source, ts, delay_ms)
    group = per_source.select(F.min("watermark")).scalar()
    limit = group + F.expr(f"INTERVAL {_micros(max_drift_ms)} MICROSECONDS")
    held = rows.groupBy(source).agg(
        F.max(F.col(ts) - F.expr(f"INTERVAL {_micros(delay_ms)} MICROSECONDS"))
        .alias("watermark"),
        F.count_if(F.col(ts) > limit).alias("held_rows"),
        F.count(F.lit(1)).alias("rows"))
    return held.select(
        source, "watermark", group.alias("group_watermark"),
        floor_div(F.unix_micros("watermark") - F.unix_micros(group), 1000).alias("drift_ms"),
        "held_rows", "rows")
