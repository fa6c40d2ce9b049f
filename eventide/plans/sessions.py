"""Session jobs: bucket events and periodic ticks grouped into gap-based sessions.

Ticks are keyed by the hash of their millisecond instant (19 keys), each
tick carrying the value 1; a session's line is ``Output: KV{key, [1, 1]}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import epoch_millis, instant_hash_key, prefixed_key, \
    truncate_millis
from eventide.operators import scan, sessions
from eventide.operators.scan import Measure
from eventide.operators.lines import session_line
from eventide.operators.validate import dedupe_by
from eventide.session import scratch_path
from eventide.sources.generators import periodic_ticks
from eventide.sources.tables import read_table

SESSION_GAP_MS = 50
TICK_INTERVAL_MS = 10
# Start of the generated tick run of the session job: 2024-01-01 00:00:00 UTC.
GENERATED_TICK_START_MS = 1704067200000


def _events(spark, data_dir):
    return read_table(spark, data_dir, "bucket_events")


def _ticks(spark, data_dir):
    return read_table(spark, data_dir, "ticks")


def event_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick's event time: ``fired_at`` truncated to the millisecond."""
    return _ticks(spark, data_dir).select("tick_id",
                                          truncate_millis("fired_at").alias("event_time"))


EVENT_TIME_SQL = """
SELECT tick_id, make_timestamp(CAST(floor(epoch_us(fired_at) / 1000) AS BIGINT) * 1000)
       AS event_time FROM ticks
"""


def keyed_ticks(ticks: DataFrame) -> DataFrame:
    """``tick_id, ms, key, value``: the instant in epoch ms, its hash key, and 1."""
    ms = epoch_millis("fired_at")
    return ticks.select("tick_id", ms.alias("ms"), instant_hash_key(ms).alias("key"),
                        F.lit(1).cast("long").alias("value"))


def instant_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick's (key from the instant hash, 1)."""
    return keyed_ticks(_ticks(spark, data_dir))


INSTANT_KEY_SQL = """
WITH t AS (SELECT tick_id, CAST(floor(epoch_us(fired_at) / 1000) AS BIGINT) AS ms FROM ticks),
h AS (SELECT tick_id, ms,
        CAST((((xor(ms, ms >> 32) & 4294967295) + 885211 + 2147483648) % 4294967296) - 2147483648
             AS BIGINT) AS h FROM t)
SELECT tick_id, ms, 'key-' || CAST(h % 10 AS VARCHAR) AS key,
       CAST(1 AS BIGINT) AS value FROM h
"""


def periodic_ticks_table(spark: SparkSession, data_dir: str, n: int = 1000,
                         interval_ms: int = TICK_INTERVAL_MS) -> DataFrame:
    """Generated stand-in ticks ``seq, ts``, typed like the ticks table's instants."""
    ts_type = _ticks(spark, data_dir).schema["fired_at"].dataType
    out = periodic_ticks(spark, interval_ms=interval_ms, n=n)
    return out.select("seq", F.col("ts").cast(ts_type))


PERIODIC_TICKS_SQL = """
SELECT range AS seq, make_timestamp(1772323200000000 + range * 10000) AS ts FROM range(1000)
"""


def _bucket_sessions(spark, data_dir, aggregates, merge_touching=False):
    events = _events(spark, data_dir)
    # Numbers are smaller than their texts to move and faster to sort.
    out = sessions.sessionize(events, "bucket", "event_ts", SESSION_GAP_MS,
                              aggregates=aggregates, merge_touching=merge_touching)
    return out.withColumn("key", prefixed_key("key")).withColumnRenamed("key", "bucket")


def _value_aggregates():
    return {"count": ("count", None), "values": ("values", "random")}


def sessionize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's 50 ms sessions (touching windows stay apart) with their sorted values."""
    return _bucket_sessions(spark, data_dir, _value_aggregates())


def sessionize_touching_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """As sessionize, but events exactly one gap apart share a session."""
    return _bucket_sessions(spark, data_dir, _value_aggregates(), merge_touching=True)


def session_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min and max per 50 ms session, without collecting the values."""
    return _bucket_sessions(spark, data_dir, {"count": ("count", None), "min": ("min", "random"),
                                              "max": ("max", "random")})


def _sessions_sql(op: str, aggs: str) -> str:
    return f"""
WITH t AS (SELECT 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, random,
                  CAST(floor(epoch_us(event_ts) / 1000) AS BIGINT) AS ms
           FROM bucket_events WHERE event_ts IS NOT NULL),
f AS (SELECT *, max(ms) OVER (PARTITION BY bucket ORDER BY ms
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM t),
g AS (SELECT *, max(CASE WHEN prev IS NULL OR ms - prev {op} 50 THEN ms END)
                  OVER (PARTITION BY bucket ORDER BY ms
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT bucket, make_timestamp(sid * 1000) AS start, make_timestamp((max(ms) + 50) * 1000) AS "end",
       {aggs}
FROM g GROUP BY bucket, sid
"""


_VALUES = "count(*) AS count, " \
    "coalesce(list_sort(list(random) FILTER (WHERE random IS NOT NULL)), []::BIGINT[]) AS values"
SESSIONIZE_SQL = _sessions_sql(">=", _VALUES)
SESSIONIZE_TOUCHING_SQL = _sessions_sql(">", _VALUES)
SESSION_STATS_SQL = _sessions_sql(">=", "count(*) AS count, min(random) AS min, max(random) AS max")


def tick_sessions(ticks: DataFrame, gap_ms: int = SESSION_GAP_MS,
                  sizes: DataFrame | None = None) -> DataFrame:
    """Sessions of keyed ticks: ``key, start, end, values, line``.

    ``sizes`` are the ticks before a shuffle that ``ticks`` come out of.
    """
    out = sessions.sessionize(keyed_ticks(ticks), "key", F.timestamp_millis("ms"), gap_ms,
                              aggregates={"values": ("values", "value")},
                              sizes=keyed_ticks(ticks if sizes is None else sizes))
    return out.withColumn("line", session_line("key", "values"))


def session_job_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ticks grouped into 50 ms sessions per instant-hash key, one line each."""
    ticks = _ticks(spark, data_dir)
    return tick_sessions(dedupe_by(ticks, "tick_id"), sizes=ticks)


def session_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The session job: sessions redistributed by key, one text line per session.

    Sessions are complete when written (a batch run sees all ticks). The
    sessions are saved as a table and their lines, rendered once, go to a
    folder of text files; the saved sessions are returned.
    """
    out = out or scratch_path(spark, "session-job")
    session_job_table(spark, data_dir).hint("rebalance", "key") \
        .write.mode("overwrite").parquet(f"{out}/sessions")
    result = spark.read.parquet(f"{out}/sessions")
    result.select("line").write.mode("overwrite").text(f"{out}/lines")
    return result


SESSION_JOB_SQL = """
WITH d AS (SELECT DISTINCT tick_id, fired_at FROM ticks),
t AS (SELECT CAST(floor(epoch_us(fired_at) / 1000) AS BIGINT) AS ms FROM d),
h AS (SELECT ms, CAST((((xor(ms, ms >> 32) & 4294967295) + 885211 + 2147483648) % 4294967296)
                      - 2147483648 AS BIGINT) AS h FROM t),
k AS (SELECT ms, 'key-' || CAST(h % 10 AS VARCHAR) AS key FROM h),
f AS (SELECT *, max(ms) OVER (PARTITION BY key ORDER BY ms
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM k),
g AS (SELECT *, max(CASE WHEN prev IS NULL OR ms - prev >= 50 THEN ms END)
                  OVER (PARTITION BY key ORDER BY ms
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT key, make_timestamp(sid * 1000) AS start, make_timestamp((max(ms) + 50) * 1000) AS "end",
       list(CAST(1 AS BIGINT)) AS values,
       'Output: KV{' || key || ', [' || array_to_string(list(1), ', ') || ']}' AS line
FROM g GROUP BY key, sid
"""


def generated_tick_sessions(spark: SparkSession, data_dir: str, n: int = 1000,
                            start_ms: int = GENERATED_TICK_START_MS) -> DataFrame:
    """The session job on generated 10 ms ticks (stand-in for the ticks table)."""
    ts_type = _ticks(spark, data_dir).schema["fired_at"].dataType
    ticks = periodic_ticks(spark, start_ms, TICK_INTERVAL_MS, n).select(
        F.col("seq").alias("tick_id"), F.col("ts").cast(ts_type).alias("fired_at"))
    return tick_sessions(ticks)


def session_sizes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions of each size (ticks per session) each key has."""
    ticks = _ticks(spark, data_dir)
    sessions_ = sessions.sessionize(keyed_ticks(dedupe_by(ticks, "tick_id")), "key",
                                    F.timestamp_millis("ms"), SESSION_GAP_MS,
                                    aggregates={"size": ("count", None)},
                                    sizes=keyed_ticks(ticks))
    return (sessions_.groupBy("key", "size")
            .agg(F.count(F.lit(1)).alias("sessions")))


SESSION_SIZES_SQL = "SELECT key, CAST(len(values) AS BIGINT) AS size, count(*) AS sessions " \
    "FROM (" + SESSION_JOB_SQL + ") GROUP BY key, size"


def tick_gaps(ticks: DataFrame, interval_ms: int = TICK_INTERVAL_MS,
              pause_ms: int = 1000) -> DataFrame:
    """Consecutive distinct ticks of a generator more than one interval apart (not pauses)."""
    # Distinct instants: two ticks at one instant are 0 ms apart and make no gap.
    instants = ["generator", epoch_millis("fired_at").alias("ms")]
    rows = dedupe_by(ticks, "tick_id").select(*instants).distinct()
    prev = scan.running(rows, ["generator"], "ms", [Measure("prev", "max", "ms")],
                        frame="exclusive", sizes=ticks.select(*instants))
    d = F.col("ms") - F.col("prev")
    gaps = prev.where((d > interval_ms) & (d <= pause_ms))
    return gaps.select("generator", F.timestamp_millis("prev").alias("before"),
                       F.timestamp_millis("ms").alias("after"),
                       (F.call_function("div", d, F.lit(interval_ms)) - 1).alias("missed"))


def tick_gap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed periodic ticks per generator."""
    return tick_gaps(_ticks(spark, data_dir))


TICK_GAP_SQL = """
WITH d AS (SELECT DISTINCT tick_id, generator, fired_at FROM ticks),
t AS (SELECT generator, CAST(floor(epoch_us(fired_at) / 1000) AS BIGINT) AS ms FROM d),
f AS (SELECT *, max(ms) OVER (PARTITION BY generator ORDER BY ms
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM t)
SELECT generator, make_timestamp(prev * 1000) AS before, make_timestamp(ms * 1000) AS after,
       CAST((ms - prev) // 10 - 1 AS BIGINT) AS missed
FROM f WHERE ms - prev > 10 AND ms - prev <= 1000
"""
