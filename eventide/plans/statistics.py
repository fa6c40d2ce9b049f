"""The statistics job: keyed count, min and max over bucket events.

Bounded mode builds each key's final state silently and saves it as a
snapshot table; unbounded mode (see :mod:`eventide.plans.live`) continues each
key from that snapshot and emits one row per live event.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import prefixed_key
from eventide.operators import snapshot as snap
from eventide.operators import stats
from eventide.operators.validate import conform, dedupe_by, quarantined_rows, valid_rows
from eventide.session import scratch_path
from eventide.sources.generators import DEFAULT_ROWS, DEFAULT_SEED, generate_table
from eventide.sources.tables import read_table

DEFAULT_BACKFILL_CUT = datetime(2026, 3, 6, tzinfo=timezone.utc)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_events")


def keyed_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count, min and (true) max per key over all events as given."""
    return stats.keyed_stats(_events(spark, data_dir))


KEYED_STATS_SQL = """
SELECT 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, count(*) AS count,
       min(random) AS min, max(random) AS max
FROM bucket_events GROUP BY bucket
"""


def keyed_stats_latest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """As keyed_stats, with max = the key's latest non-null value by arrival."""
    return stats.keyed_stats(_events(spark, data_dir), max_mode="latest")


KEYED_STATS_LATEST_SQL = """
SELECT 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, count(*) AS count,
       min(random) AS min, arg_max(random, seq) FILTER (WHERE random IS NOT NULL) AS max
FROM bucket_events GROUP BY bucket
"""


def running_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its key's running count, min and max in arrival order."""
    return stats.running_stats(_events(spark, data_dir))


RUNNING_STATS_SQL = """
SELECT seq, 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, random,
       count(*) OVER w AS count, min(random) OVER w AS min, max(random) OVER w AS max
FROM bucket_events
WINDOW w AS (PARTITION BY bucket ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_stats_latest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statistics whose max is the latest non-null value so far."""
    return stats.running_stats(_events(spark, data_dir), max_mode="latest")


RUNNING_STATS_LATEST_SQL = """
SELECT seq, 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, random,
       count(*) OVER w AS count, min(random) OVER w AS min,
       last_value(random IGNORE NULLS) OVER w AS max
FROM bucket_events
WINDOW w AS (PARTITION BY bucket ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def prefixed_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's statistics key text."""
    return _events(spark, data_dir).select("seq", "bucket", prefixed_key("bucket").alias("key"))


PREFIXED_KEY_SQL = """
SELECT seq, bucket, 'bucket-' || CAST(bucket AS VARCHAR) AS key FROM bucket_events
"""


def group_values_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's non-null values, sorted, duplicates kept.

    The list of a key is one row by definition, so a hot key's list is as long
    as the key; it is built from per-value counts (see
    :func:`eventide.operators.stats.group_values`). For keys too hot to hold
    in one row, use the session or keyed statistics instead.
    """
    return stats.group_values(_events(spark, data_dir))


GROUP_VALUES_SQL = """
SELECT 'bucket-' || CAST(bucket AS VARCHAR) AS bucket,
       coalesce(list_sort(list(random) FILTER (WHERE random IS NOT NULL)), []::BIGINT[]) AS values
FROM bucket_events GROUP BY bucket
"""


def reshuffle(df: DataFrame, key: str = "bucket", partitions: int | None = None) -> DataFrame:
    """Redistribute rows by ``key`` without changing them.

    A key with more rows than fit a task well is spread over several.
    """
    return df.hint("rebalance", partitions, key) if partitions else df.hint("rebalance", key)


def reshuffle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket events redistributed by bucket."""
    return reshuffle(_events(spark, data_dir))


RESHUFFLE_SQL = "SELECT seq, bucket, random, timezone('UTC', event_ts) AS event_ts, source, " \
    "timezone('UTC', arrived_at) AS arrived_at FROM bucket_events"


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the reason it fails the typed record, or null when valid."""
    return conform(_events(spark, data_dir)).select("seq", "bucket", "random", "reason")


CONFORM_SQL = """
SELECT seq, bucket, random,
  CASE WHEN bucket IS NULL THEN 'bucket_null'
       WHEN bucket NOT BETWEEN 0 AND 999 THEN 'bucket_range'
       WHEN random IS NULL THEN 'random_null'
       WHEN random NOT BETWEEN 0 AND 1000000 THEN 'random_range' END AS reason
FROM bucket_events
"""


def write_conformed(events: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Write valid rows to a typed table and failing rows, with reasons, to a quarantine."""
    valid_rows(events).write.mode("overwrite").parquet(typed_path)
    quarantined_rows(events).write.mode("overwrite").parquet(quarantine_path)


def conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed and quarantine tables, then return all rows with their reason."""
    out = scratch_path(spark, "conform")
    write_conformed(_events(spark, data_dir), f"{out}/valid", f"{out}/quarantine")
    valid = spark.read.parquet(f"{out}/valid").withColumn("reason", F.lit(None).cast("string"))
    bad = spark.read.parquet(f"{out}/quarantine")
    return valid.unionByName(bad).select("seq", "bucket", "random", "reason")


def dedupe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket events with redelivered copies removed."""
    return dedupe_by(_events(spark, data_dir), "seq")


def dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated table and return it as read back."""
    out = scratch_path(spark, "dedupe")
    dedupe_table(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


DEDUPE_SQL = "SELECT DISTINCT seq, bucket, random, timezone('UTC', event_ts) AS event_ts, " \
    "source, timezone('UTC', arrived_at) AS arrived_at FROM bucket_events"


def backfill_table(spark: SparkSession, data_dir: str,
                   cut: datetime = DEFAULT_BACKFILL_CUT) -> DataFrame:
    """Snapshot of valid history arriving before ``cut``, copies counted once."""
    return snap.backfill(_events(spark, data_dir), F.lit(cut))


def backfill_job(spark: SparkSession, data_dir: str,
                 cut: datetime = DEFAULT_BACKFILL_CUT, out: str | None = None) -> DataFrame:
    """Bounded mode: quarantine invalid history, save the snapshot table, return it."""
    out = out or scratch_path(spark, "backfill")
    events = _events(spark, data_dir)
    history = events.where(F.col("arrived_at") < F.lit(cut))
    quarantined_rows(history).write.mode("overwrite").parquet(f"{out}/quarantine")
    snap.backfill(events, F.lit(cut)).write.mode("overwrite").parquet(f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")


BACKFILL_SQL = """
WITH h AS (SELECT DISTINCT seq, bucket, random FROM bucket_events
           WHERE arrived_at < TIMESTAMPTZ '2026-03-06 00:00:00+00'
             AND bucket BETWEEN 0 AND 999 AND random BETWEEN 0 AND 1000000),
c AS (SELECT coalesce(
        (SELECT min(seq) FROM bucket_events WHERE arrived_at >= TIMESTAMPTZ '2026-03-06 00:00:00+00'),
        (SELECT max(seq) + 1 FROM bucket_events WHERE arrived_at < TIMESTAMPTZ '2026-03-06 00:00:00+00')
      ) AS cut_seq)
SELECT 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, count(*) AS count, min(random) AS min,
       max(random) AS max, (SELECT cut_seq FROM c) AS cut_seq
FROM h GROUP BY bucket
"""


def snapshot_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next snapshot: valid events after the saved snapshot's cut merged into it."""
    return snap.upsert(read_table(spark, data_dir, "stat_snapshot"), _events(spark, data_dir))


def snapshot_upsert_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the next snapshot as a new table (the old one is never modified) and return it."""
    out = out or scratch_path(spark, "snapshot")
    events = _events(spark, data_dir)
    cut = stats.cut_of(read_table(spark, data_dir, "stat_snapshot"))
    quarantined_rows(events.where(F.col("seq") >= cut)).write.mode("overwrite") \
        .parquet(f"{out}/quarantine")
    snapshot_upsert_table(spark, data_dir).write.mode("overwrite").parquet(f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")


SNAPSHOT_UPSERT_SQL = """
WITH cut AS (SELECT max(cut_seq) AS c FROM stat_snapshot),
n AS (SELECT DISTINCT seq, bucket, random FROM bucket_events
      WHERE seq >= (SELECT c FROM cut)
        AND bucket BETWEEN 0 AND 999 AND random BETWEEN 0 AND 1000000),
ns AS (SELECT 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, count(*) AS count,
              min(random) AS min, max(random) AS max FROM n GROUP BY bucket)
SELECT coalesce(s.bucket, ns.bucket) AS bucket,
       CAST(coalesce(s.count, 0) + coalesce(ns.count, 0) AS BIGINT) AS count,
       least(s.min, ns.min) AS min, greatest(s.max, ns.max) AS max,
       CAST(coalesce((SELECT max(seq) + 1 FROM n), (SELECT c FROM cut)) AS BIGINT) AS cut_seq
FROM stat_snapshot s FULL OUTER JOIN ns ON s.bucket = ns.bucket
"""


def snapshot_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed checks of the saved snapshot, one row per check per row."""
    return snap.audit(read_table(spark, data_dir, "stat_snapshot"))


SNAPSHOT_AUDIT_SQL = """
WITH m AS (SELECT cut_seq FROM stat_snapshot WHERE cut_seq IS NOT NULL
           GROUP BY cut_seq ORDER BY count(*) DESC, cut_seq ASC LIMIT 1),
c AS (
  SELECT bucket, 'bucket_form' AS "check" FROM stat_snapshot
    WHERE NOT regexp_matches(bucket, '^bucket-(0|[1-9][0-9]{0,2})$')
  UNION ALL SELECT bucket, 'count' FROM stat_snapshot WHERE count < 1
  UNION ALL SELECT bucket, 'range' FROM stat_snapshot
    WHERE min NOT BETWEEN 0 AND 1000000 OR max NOT BETWEEN 0 AND 1000000
  UNION ALL SELECT bucket, 'order' FROM stat_snapshot WHERE min > max
  UNION ALL SELECT bucket, 'cut' FROM stat_snapshot WHERE cut_seq <> (SELECT cut_seq FROM m)
  UNION ALL SELECT bucket, 'null' FROM stat_snapshot
    WHERE bucket IS NULL OR count IS NULL OR min IS NULL OR max IS NULL
       OR cut_seq IS NULL OR saved_at IS NULL)
SELECT bucket, "check" FROM c
"""


def resume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statistics of events after the saved snapshot's cut, seeded by it."""
    return stats.resume_from_snapshot(_events(spark, data_dir),
                                      read_table(spark, data_dir, "stat_snapshot"))


RESUME_SQL = """
WITH cut AS (SELECT max(cut_seq) AS c FROM stat_snapshot),
live AS (SELECT seq, 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, random
         FROM bucket_events WHERE seq >= (SELECT c FROM cut)),
run AS (SELECT *, count(*) OVER w AS n, min(random) OVER w AS mn, max(random) OVER w AS mx
        FROM live
        WINDOW w AS (PARTITION BY bucket ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.seq, r.bucket, r.random, CAST(coalesce(s.count, 0) + r.n AS BIGINT) AS count,
       CASE WHEN s.min IS NULL THEN r.mn WHEN r.mn IS NULL THEN s.min ELSE least(s.min, r.mn) END AS min,
       CASE WHEN s.max IS NULL THEN r.mx WHEN r.mx IS NULL THEN s.max ELSE greatest(s.max, r.mx) END AS max
FROM run r LEFT JOIN stat_snapshot s ON r.bucket IS NOT DISTINCT FROM s.bucket
"""


def by_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min and max of valid, counted-once events per source and key."""
    events = dedupe_by(valid_rows(_events(spark, data_dir)), "seq")
    return events.groupBy("source", prefixed_key("bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("count"), F.min("random").alias("min"),
        F.max("random").alias("max"))


BY_SOURCE_SQL = """
WITH v AS (SELECT DISTINCT seq, bucket, random, source FROM bucket_events
           WHERE bucket BETWEEN 0 AND 999 AND random BETWEEN 0 AND 1000000)
SELECT source, 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, count(*) AS count,
       min(random) AS min, max(random) AS max
FROM v GROUP BY source, bucket
"""


def generated_table(spark: SparkSession, data_dir: str, n: int = DEFAULT_ROWS,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Generated stand-in events ``seq, bucket, random`` typed like ``bucket_events``."""
    schema = _events(spark, data_dir).schema
    return generate_table(spark, n, seed).select(
        *[F.col(c).cast(schema[c].dataType) for c in ("seq", "bucket", "random")])


def generated_statistics(spark: SparkSession, data_dir: str, n: int = DEFAULT_ROWS,
                         seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """The bounded job on generated input: per-key statistics saved as a snapshot.

    The generated rows take the column types of ``bucket_events``; nothing
    per event is emitted, only the snapshot table is written.
    """
    rows = generated_table(spark, data_dir, n, seed)
    out = out or scratch_path(spark, "generated-snapshot")
    stats.keyed_stats(rows).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
