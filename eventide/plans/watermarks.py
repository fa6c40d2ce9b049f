"""Watermark, lateness and source-drift reports over bucket events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import stats, watermarks
from eventide.session import scratch_path
from eventide.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "bucket_events")


def bounded_watermark_table(spark: SparkSession, data_dir: str, delay_ms: int = 0) -> DataFrame:
    """Each event with its source's watermark on arrival and whether it is late."""
    marked = watermarks.bounded_watermark(_events(spark, data_dir), delay_ms=delay_ms)
    return marked.select("seq", "source", "event_ts", "watermark", "is_late")


_MARKED_SQL = """
WITH m AS (SELECT *, max(event_ts) OVER (PARTITION BY source ORDER BY seq
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
           FROM bucket_events)
"""
BOUNDED_WATERMARK_SQL = _MARKED_SQL + """
SELECT seq, source, timezone('UTC', event_ts) AS event_ts, timezone('UTC', wm) AS watermark,
       event_ts < wm AS is_late FROM m
"""


def late_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late events (behind their source's watermark) with how late they are."""
    marked = watermarks.bounded_watermark(_events(spark, data_dir))
    return watermarks.late_rows(marked).select("seq", "bucket", "random", "source", "event_ts",
                                               "watermark", "lateness_ms")


LATE_ROWS_SQL = _MARKED_SQL + """
SELECT seq, bucket, random, source, timezone('UTC', event_ts) AS event_ts,
       timezone('UTC', wm) AS watermark,
       CAST(floor((epoch_us(wm) - epoch_us(event_ts)) / 1000) AS BIGINT) AS lateness_ms
FROM m WHERE event_ts < wm
"""


def late_row_quarantine_job(spark: SparkSession, data_dir: str,
                            out: str | None = None) -> DataFrame:
    """Set late events aside from on-time ones, and return the late ones.

    All events go to ``<out>/events`` in one write, in the folders ``late=false``
    (the main table) and ``late=true`` (the quarantine).
    """
    out = out or scratch_path(spark, "late-rows")
    marked = watermarks.bounded_watermark(_events(spark, data_dir))
    marked.withColumn("late", F.coalesce("is_late", F.lit(False))) \
        .write.mode("overwrite").partitionBy("late").parquet(f"{out}/events")
    events = spark.read.schema(marked.schema.add("late", "boolean")).parquet(f"{out}/events")
    return watermarks.late_rows(events.where("late")).select(
        "seq", "bucket", "random", "source", "event_ts", "watermark", "lateness_ms")


def on_time_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed statistics over the events that were not late."""
    marked = watermarks.bounded_watermark(_events(spark, data_dir))
    return stats.keyed_stats(watermarks.on_time_rows(marked))


ON_TIME_STATS_SQL = _MARKED_SQL + """
SELECT 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, count(*) AS count, min(random) AS min,
       max(random) AS max
FROM m WHERE NOT coalesce(event_ts < wm, false) GROUP BY bucket
"""


def alignment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with whether watermark alignment would hold them back."""
    return watermarks.watermark_alignment(_events(spark, data_dir)).select(
        "seq", "source", "event_ts", "held")


_GROUP_SQL = """
WITH r AS (SELECT * FROM bucket_events WHERE source IS NOT NULL AND event_ts IS NOT NULL),
w AS (SELECT source, max(event_ts) AS wm, count(*) AS n FROM r GROUP BY source),
g AS (SELECT min(wm) AS gw FROM w)
"""
ALIGNMENT_SQL = _GROUP_SQL + """
SELECT seq, source, timezone('UTC', event_ts) AS event_ts,
       event_ts > (SELECT gw FROM g) + INTERVAL 1 MINUTE AS held FROM r
"""


def drift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: final watermark, drift ahead of the slowest, rows held and rows."""
    return watermarks.source_drift(_events(spark, data_dir))


DRIFT_SQL = _GROUP_SQL + """
SELECT w.source, timezone('UTC', w.wm) AS watermark, timezone('UTC', (SELECT gw FROM g)) AS group_watermark,
       CAST(floor((epoch_us(w.wm) - epoch_us((SELECT gw FROM g))) / 1000) AS BIGINT) AS drift_ms,
       (SELECT count(*) FROM r WHERE r.source = w.source
          AND r.event_ts > (SELECT gw FROM g) + INTERVAL 1 MINUTE) AS held_rows,
       w.n AS rows
FROM w
"""


def approx_keys_table(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per source and UTC day, to size per-key state.

    A HyperLogLog++ sketch per group (``approx_count_distinct``) merges
    map-side, so no distinct keys are shuffled; ``rsd`` 0.01 keeps estimates
    well inside 5% of the true count.
    """
    events = _events(spark, data_dir).where(
        F.col("source").isNotNull() & F.col("bucket").isNotNull() & F.col("event_ts").isNotNull())
    return events.groupBy("source", F.to_date("event_ts").alias("day")).agg(
        F.approx_count_distinct("bucket", rsd).cast("double").alias("approx_keys"),
        F.count(F.lit(1)).alias("rows"))
