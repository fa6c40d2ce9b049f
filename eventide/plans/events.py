"""Statistics and sessions over the shared ``events`` table.

Role mapping: the bucket is ``user_id``, the value is ``value`` in cents
(times 100, rounded half away from zero) and arrival order is ``event_id``,
then cents with nulls first.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import sessions, stats
from eventide.session import scratch_path
from eventide.sources.tables import read_events

DEFAULT_EVENT_CUT = datetime(2024, 1, 21, tzinfo=timezone.utc)
SESSION_GAP_MS = 30 * 60 * 1000


def bucketed(events: DataFrame) -> DataFrame:
    """``event_id, user_id, cents, ts, event_type`` with cents rounded half away from zero."""
    return events.select("event_id", "user_id",
                         F.round(F.col("value") * 100, 0).cast("long").alias("cents"),
                         "ts", "event_type")


def value_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user bucket: events and smallest and largest value in cents."""
    rows = bucketed(read_events(spark, data_dir))
    return stats.keyed_stats(rows, "user_id", "cents", order="event_id")


VALUE_STATS_SQL = """
SELECT 'bucket-' || CAST(user_id AS VARCHAR) AS bucket, count(*) AS count,
       min(CAST(round(value * 100) AS BIGINT)) AS min, max(CAST(round(value * 100) AS BIGINT)) AS max
FROM events GROUP BY user_id
"""


def _running(rows: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    out = stats.running_stats(rows, "user_id", "cents", order="event_id", ties=("cents",), seed=seed)
    return out.select("event_id", "bucket", "cents", "count", "min", "max")


def running_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its user bucket's running count, min and max in cents."""
    return _running(bucketed(read_events(spark, data_dir)))


RUNNING_STATS_SQL = """
WITH r AS (SELECT event_id, 'bucket-' || CAST(user_id AS VARCHAR) AS bucket,
                  CAST(round(value * 100) AS BIGINT) AS cents FROM events)
SELECT event_id, bucket, cents, count(*) OVER w AS count, min(cents) OVER w AS min,
       max(cents) OVER w AS max
FROM r WINDOW w AS (PARTITION BY bucket ORDER BY event_id, cents NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sessions_table(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each user's sessions separated by ``gap_ms`` of inactivity, with event types seen."""
    events = read_events(spark, data_dir)
    out = sessions.sessionize(
        events, "user_id", "ts", gap_ms,
        aggregates={"events": ("count", None), "event_types": ("distinct_values", "event_type")})
    return out.withColumnRenamed("key", "user_id")


SESSIONS_SQL = """
WITH t AS (SELECT user_id, event_type, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ms
           FROM events WHERE ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ms) OVER (PARTITION BY user_id ORDER BY ms) IS NULL
                       OR ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) >= 1800000
                     THEN 1 ELSE 0 END AS s FROM t),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ms
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, make_timestamp(min(ms) * 1000) AS start,
       make_timestamp((max(ms) + 1800000) * 1000) AS "end", count(*) AS events,
       coalesce(list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)),
                []::VARCHAR[]) AS event_types
FROM g GROUP BY user_id, sid
"""


def backfill_resume_table(spark: SparkSession, data_dir: str,
                          cut: datetime = DEFAULT_EVENT_CUT, out: str | None = None) -> DataFrame:
    """Backfill per-bucket state from events before ``cut``, save it, resume after it.

    The history state is written as a table (one row per bucket) and read
    back, which is also where the lineage of the live part starts.
    """
    rows = bucketed(read_events(spark, data_dir))
    history = rows.where(F.col("ts") < F.lit(cut))
    live = rows.where(~(F.col("ts") < F.lit(cut)) | F.col("ts").isNull())
    out = out or scratch_path(spark, "event-snapshot")
    stats.keyed_stats(history, "user_id", "cents", order="event_id") \
        .write.mode("overwrite").parquet(out)
    return _running(live, seed=spark.read.parquet(out))


BACKFILL_RESUME_SQL = """
WITH r AS (SELECT event_id, ts, 'bucket-' || CAST(user_id AS VARCHAR) AS bucket,
                  CAST(round(value * 100) AS BIGINT) AS cents FROM events),
h AS (SELECT bucket, count(*) AS n, min(cents) AS mn, max(cents) AS mx FROM r
      WHERE ts < TIMESTAMP '2024-01-21 00:00:00' GROUP BY bucket),
l AS (SELECT * FROM r WHERE NOT (ts < TIMESTAMP '2024-01-21 00:00:00') OR ts IS NULL),
run AS (SELECT event_id, bucket, cents, count(*) OVER w AS n, min(cents) OVER w AS mn,
               max(cents) OVER w AS mx
        FROM l WINDOW w AS (PARTITION BY bucket ORDER BY event_id, cents NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run.event_id, run.bucket, run.cents, CAST(coalesce(h.n, 0) + run.n AS BIGINT) AS count,
       CASE WHEN h.mn IS NULL THEN run.mn WHEN run.mn IS NULL THEN h.mn
            ELSE least(h.mn, run.mn) END AS min,
       CASE WHEN h.mx IS NULL THEN run.mx WHEN run.mx IS NULL THEN h.mx
            ELSE greatest(h.mx, run.mx) END AS max
FROM run LEFT JOIN h ON run.bucket IS NOT DISTINCT FROM h.bucket
"""
