"""Session jobs that lose no event to lateness: live with a closing step, and merged after the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import prefixed_key
from eventide.operators.lines import session_line
from eventide.operators.sessions import merge_sessions, session_changes, sessionize
from eventide.operators.validate import dedupe_by
from eventide.operators.watermarks import bounded_watermark
from eventide.plans.sessions import SESSION_GAP_MS, keyed_ticks
from eventide.session import scratch_path
from eventide.sources.tables import read_stream, read_table, table_glob
from eventide.streaming.batches import write_batch
from eventide.streaming.sessions import complete_sessions, start_session_pieces
from eventide.streaming.sinks import read_written, run_until_done

AVAILABLE_NOW = {"availableNow": True}
VALUES = {"count": ("count", None), "values": ("values", "random")}
TICK_VALUES = {"values": ("values", "value")}
STATS = {"count": ("count", None), "min": ("min", "random"), "max": ("max", "random")}


def tick_session_stream(spark: SparkSession, ticks: DataFrame, store: str) -> DataFrame:
    """Run the session job on a stream of ticks until its end; then print every session once.

    Repeated deliveries of a tick are dropped by its id, also across batches;
    Spark keeps the ids in its state store. Run again on the same ``store``, the
    job reads on from its checkpoint and prints the sessions of all ticks so far.
    """
    keyed = keyed_ticks(ticks.dropDuplicates(["tick_id"])).withColumn("at", F.timestamp_millis("ms"))
    run_until_done(start_session_pieces(keyed, store, f"{store}/checkpoint", key="key", ts="at",
                                        gap_ms=SESSION_GAP_MS, aggregates=TICK_VALUES, trigger=AVAILABLE_NOW))
    sessions = complete_sessions(spark, store, SESSION_GAP_MS, TICK_VALUES)
    write_batch(sessions.withColumn("line", session_line("key", "values")), f"{store}/sessions", 0)
    out = read_written(spark, f"{store}/sessions")
    write_batch(out.select(F.col("line").alias("value")), f"{store}/lines", 0, "text")
    return out


def session_job_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session job on the ticks read as a stream."""
    return tick_session_stream(spark, read_stream(spark, table_glob(data_dir, "ticks"), "ticks"),
                               scratch_path(spark, "session-job-stream"))


def event_session_stream(spark: SparkSession, events: DataFrame, store: str,
                         gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of a stream of bucket events after its end, which closes all that are open."""
    keyed = events.select(F.col("bucket").alias("key"), "event_ts", "random")
    run_until_done(start_session_pieces(keyed, store, f"{store}/checkpoint", key="key", ts="event_ts",
                                        gap_ms=gap_ms, aggregates=VALUES, trigger=AVAILABLE_NOW))
    write_batch(complete_sessions(spark, store, gap_ms, VALUES).withColumn("key", prefixed_key("key")),
                f"{store}/sessions", 0)
    return read_written(spark, f"{store}/sessions").withColumnRenamed("key", "bucket")


def session_stream_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sessions of the events read as a stream, none missing events that came late."""
    return event_session_stream(spark, read_stream(spark, table_glob(data_dir, "bucket_events"), "bucket_events"),
                                scratch_path(spark, "session-stream-final"))


def upsert_late_events(spark: SparkSession, events: DataFrame, store: str,
                       gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Build sessions without late events, save them, then merge the late events in.

    An event is late if its source had reached a later time before. ``store``
    gets the saved ``sessions``, those of the late events alone, the ``merged``
    ones, and the events as read once. The merge reads no events again. Returns
    every session with its ``change``.
    """
    # Copies of an event meet the same watermark, so they can go after it is known, without the source's text.
    marked = bounded_watermark(events.select("seq", "bucket", "random", "source", "event_ts")).select(
        "seq", F.col("bucket").alias("key"), "event_ts", "random", F.coalesce("is_late", F.lit(False)).alias("late"))
    marked = dedupe_by(marked, "seq").where(F.col("event_ts").isNotNull()).drop("seq")
    marked.write.partitionBy("late").parquet(f"{store}/events")
    events = spark.read.schema(marked.schema).parquet(f"{store}/events")

    for name, part in (("sessions", "not late"), ("late-sessions", "late")):
        sessionize(events.where(part), "key", "event_ts", gap_ms, aggregates=STATS).write.parquet(f"{store}/{name}")
    saved, late = (spark.read.parquet(f"{store}/{name}") for name in ("sessions", "late-sessions"))
    merge_sessions(saved.unionByName(late), gap_ms, aggregates=STATS).write.parquet(f"{store}/merged")
    return session_changes(saved, spark.read.parquet(f"{store}/merged"))


def session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the bucket events after late ones were merged in, and how each changed."""
    changes = upsert_late_events(spark, read_table(spark, data_dir, "bucket_events"),
                                 scratch_path(spark, "session-upsert"))
    return changes.withColumn("key", prefixed_key("key")).withColumnRenamed("key", "bucket")


def _sessions_of(rows: str) -> str:
    return f"""
  SELECT bucket, sid, max(ms) + 50 AS e, count(*) AS n, min(random) AS mn, max(random) AS mx FROM (
    SELECT *, max(CASE WHEN prev IS NULL OR ms - prev >= 50 THEN ms END)
                OVER (PARTITION BY bucket ORDER BY ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM (SELECT *, max(ms) OVER (PARTITION BY bucket ORDER BY ms
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM {rows}))
  GROUP BY bucket, sid"""


SESSION_UPSERT_SQL = f"""
WITH d AS (SELECT DISTINCT seq, bucket, random, event_ts, source FROM bucket_events WHERE event_ts IS NOT NULL),
m AS (SELECT *, coalesce(event_ts < max(event_ts) OVER (PARTITION BY source ORDER BY seq
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late FROM d),
t AS (SELECT 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, random, late,
             CAST(floor(epoch_us(event_ts) / 1000) AS BIGINT) AS ms FROM m),
s AS ({_sessions_of("(SELECT * FROM t WHERE NOT late)")}),
a AS ({_sessions_of("t")})
SELECT coalesce(a.bucket, s.bucket) AS bucket, make_timestamp(coalesce(a.sid, s.sid) * 1000) AS start,
       make_timestamp(coalesce(a.e, s.e) * 1000) AS "end", coalesce(a.n, s.n) AS count,
       CASE WHEN a.sid IS NULL THEN s.mn ELSE a.mn END AS min, CASE WHEN a.sid IS NULL THEN s.mx ELSE a.mx END AS max,
       CASE WHEN s.sid IS NULL THEN 'added' WHEN a.sid IS NULL THEN 'removed'
            WHEN a.n <> s.n THEN 'changed' ELSE 'same' END AS change
FROM s FULL JOIN a ON s.bucket IS NOT DISTINCT FROM a.bucket AND s.sid = a.sid
"""
