"""Recovery of the replay job: repaired sequences, catching up after a failure, and an audit of restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.lcg import next_int_at
from eventide.operators.replay import keyed_records
from eventide.plans.replay import NUMBER_OF_STATE
from eventide.session import scratch_path
from eventide.sources.split_stream import position_stream
from eventide.sources.splits import dense_positions, last_completed_checkpoints
from eventide.sources.tables import read_table
from eventide.streaming.sinks import read_written, run_until_done, start_recoverable_write


def repaired(reads: DataFrame, splits: DataFrame) -> DataFrame:
    """Each known split's whole sequence up to the last position read, and where each number comes from.

    ``number`` is the one that the split's seed gives. ``origin`` tells what
    ``reads`` hold for the position: ``read`` if any attempt has this number,
    else ``corrupt`` if one has another, else ``null`` if there are rows, else
    ``missing``.
    """
    last = reads.groupBy("split_idx").agg(F.max("seq").alias("last"), F.lit(0).cast("long").alias("first"))
    whole = dense_positions(last.join(splits.select("split_idx", "seed"), "split_idx"))
    whole = whole.select("split_idx", "seq", next_int_at("seed", "seq").alias("number"))
    found = reads.select("split_idx", "seq", F.col("number").alias("found"), F.lit(True).alias("row"))
    same = F.col("found") == F.col("number")
    return whole.join(found, ["split_idx", "seq"], "left").groupBy("split_idx", "seq", "number").agg(
        F.when(F.max(same), "read").when(F.max(~same), "corrupt").when(F.max("row"), "null")
        .otherwise("missing").alias("origin"))


def replay_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired sequences, saved as a table; reads of unknown splits are set aside beside it."""
    out = scratch_path(spark, "replay-repair")
    reads, splits = (read_table(spark, data_dir, name) for name in ("split_reads", "source_splits"))
    reads.join(splits, "split_idx", "left_anti").write.parquet(f"{out}/quarantine")
    repaired(reads, splits).write.parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


REPLAY_REPAIR_SQL = f"""
WITH RECURSIVE m AS (SELECT r.split_idx, any_value(s.seed) AS seed, max(r.seq) AS last
                     FROM split_reads r JOIN source_splits s USING (split_idx) GROUP BY r.split_idx),
g(split_idx, last, k, s) AS (
  SELECT split_idx, last, 0, CAST(xor(seed, 25214903917) & 281474976710655 AS HUGEINT) FROM m
  UNION ALL
  SELECT split_idx, last, k + 1, (s * 25214903917 + 11) % 281474976710656 FROM g WHERE k <= last),
w AS (SELECT split_idx, CAST(k - 1 AS BIGINT) AS seq, {NUMBER_OF_STATE} AS number FROM g WHERE k > 0)
SELECT w.split_idx, w.seq, w.number,
       CASE WHEN bool_or(r.number = w.number) THEN 'read' WHEN bool_or(r.number <> w.number) THEN 'corrupt'
            WHEN count(r.seq) > 0 THEN 'null' ELSE 'missing' END AS origin
FROM w LEFT JOIN split_reads r ON r.split_idx = w.split_idx AND r.seq = w.seq
GROUP BY w.split_idx, w.seq, w.number
"""


def catch_up(spark: SparkSession, reads: DataFrame, checkpoints: DataFrame, splits: DataFrame, out: str,
             trigger: dict | None = None, after_write=None) -> DataFrame:
    """Read every split on from its last completed checkpoint until all are as far as the furthest.

    The splits are read as a stream whose checkpoint holds each one's position.
    Records are keyed and written below ``out`` as ``rows`` and as text
    ``lines``, one folder per batch, which a failed batch leaves empty. Run
    again on the same ``out``, the job goes on where it stopped.
    """
    known = reads.join(splits, "split_idx", "left_semi").groupBy("split_idx").agg(F.max("seq").alias("last"))
    done = last_completed_checkpoints(checkpoints.where("completed_at is not null"))
    # One row per split, as many as the source has.
    starts = known.join(done, "split_idx", "left").select(
        "split_idx", "last", F.coalesce("position", F.lit(0)).alias("position")).collect()
    end = max((r["last"] for r in starts), default=-1) + 1
    positions = position_stream(spark, {r["split_idx"]: r["position"] for r in starts}, end)
    records = positions.join(splits.select("split_idx", "seed"), "split_idx").select(
        "split_idx", "seq", next_int_at("seed", "seq").alias("number"))
    run_until_done(start_recoverable_write(
        keyed_records(records), f"{out}/rows", f"{out}/checkpoint", lines=f"{out}/lines",
        trigger=trigger or {"availableNow": True}, after_write=after_write))
    return read_written(spark, f"{out}/rows")


def replay_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed replay job restarted, until every split has caught up."""
    tables = (read_table(spark, data_dir, name) for name in ("split_reads", "split_checkpoints", "source_splits"))
    return catch_up(spark, *tables, scratch_path(spark, "catch-up"))


REPLAY_CATCH_UP_SQL = f"""
WITH RECURSIVE k AS (SELECT split_idx, max(seq) AS last, any_value(seed) AS seed
                     FROM split_reads JOIN source_splits USING (split_idx) GROUP BY split_idx),
c AS (SELECT split_idx, arg_max(position, (completed_at, position, checkpoint_id)) AS position
      FROM split_checkpoints WHERE status = 'completed' AND completed_at IS NOT NULL GROUP BY split_idx),
m AS (SELECT k.split_idx, seed, coalesce(position, 0) AS position, (SELECT max(last) FROM k) AS last
      FROM k LEFT JOIN c ON k.split_idx = c.split_idx),
g(split_idx, position, last, k, s) AS (
  SELECT split_idx, position, last, 0, CAST(xor(seed, 25214903917) & 281474976710655 AS HUGEINT) FROM m
  UNION ALL
  SELECT split_idx, position, last, k + 1, (s * 25214903917 + 11) % 281474976710656 FROM g WHERE k <= last),
w AS (SELECT split_idx, CAST(k - 1 AS BIGINT) AS seq, {NUMBER_OF_STATE} AS number FROM g WHERE k - 1 >= position)
SELECT *, 'key-' || CAST(number % 10 AS VARCHAR) AS key,
       split_idx || ': key-' || CAST(number % 10 AS VARCHAR) || '=' || number AS line FROM w
"""


def restarts(reads: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """One row for each attempt of a split but its first: where it went on, and what it read again.

    The checkpoint is the last one completed by the attempt's first read;
    without one, position 0 is expected.
    """
    positions = reads.groupBy("split_idx", "seq", "attempt").agg(F.min("read_at").alias("from"),
                                                                F.max("read_at").alias("to"))
    before = F.min("attempt").over(Window.partitionBy("split_idx", "seq"))
    attempts = positions.withColumn("again", F.col("attempt") > before).groupBy("split_idx", "attempt").agg(
        F.min("from").alias("started_at"), F.max("to").alias("ended_at"), F.min("seq").alias("first_seq"),
        F.count_if("again").alias("reread"))
    earlier = Window.partitionBy("split_idx").orderBy("attempt").rowsBetween(Window.unboundedPreceding, -1)
    attempts = attempts.withColumn("reached_at", F.max("ended_at").over(earlier)).where("reached_at is not null")
    # Restarts and checkpoints of a split in one order of time; a restart sees the checkpoint before it.
    done = checkpoints.where("status = 'completed' and completed_at is not null").select(
        "split_idx", F.col("completed_at").alias("at"), F.struct("position", "checkpoint_id").alias("saved"))
    timeline = attempts.withColumn("at", F.col("started_at")).unionByName(done, allowMissingColumns=True)
    order = Window.partitionBy("split_idx").orderBy("at", F.col("attempt").isNotNull(), "saved")
    last = timeline.withColumn("saved", F.last("saved", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0))).where("attempt is not null")
    expected = F.coalesce("saved.position", F.lit(0))
    verdict = (F.when(F.col("first_seq") == expected, "exact").when(F.col("first_seq") > expected, "skipped")
               .otherwise("repeated"))
    paused = F.call_function("div", F.unix_micros("started_at") - F.unix_micros("reached_at"), F.lit(1000))
    return last.select("split_idx", "attempt", "started_at", "saved.checkpoint_id", "saved.position", "first_seq",
                       verdict.alias("verdict"), "reread", paused.alias("paused_ms"))


def restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every restart of the replay job, checked against its checkpoints."""
    return restarts(read_table(spark, data_dir, "split_reads"), read_table(spark, data_dir, "split_checkpoints"))


RESTART_AUDIT_SQL = """
WITH a AS (SELECT split_idx, attempt, min(read_at) AS started, max(read_at) AS ended, min(seq) AS first_seq
           FROM split_reads GROUP BY split_idx, attempt),
r AS (SELECT * FROM a WHERE attempt > (SELECT min(attempt) FROM a b WHERE b.split_idx = a.split_idx)),
c AS (SELECT r.split_idx, r.attempt, arg_max(checkpoint_id, (completed_at, position, checkpoint_id)) AS checkpoint_id,
             arg_max(position, (completed_at, position, checkpoint_id)) AS position
      FROM r JOIN split_checkpoints k ON k.split_idx = r.split_idx AND status = 'completed' AND completed_at <= started
      GROUP BY r.split_idx, r.attempt),
p AS (SELECT split_idx, seq, attempt, min(attempt) OVER (PARTITION BY split_idx, seq) AS lowest
      FROM (SELECT DISTINCT split_idx, seq, attempt FROM split_reads)),
n AS (SELECT split_idx, attempt, count(*) FILTER (WHERE attempt > lowest) AS reread FROM p GROUP BY split_idx, attempt)
SELECT r.split_idx, r.attempt, timezone('UTC', r.started) AS started_at, c.checkpoint_id, c.position, r.first_seq,
       CASE WHEN r.first_seq = coalesce(c.position, 0) THEN 'exact'
            WHEN r.first_seq > coalesce(c.position, 0) THEN 'skipped' ELSE 'repeated' END AS verdict, n.reread,
       CAST(trunc((epoch_us(r.started) - (SELECT max(epoch_us(b.ended)) FROM a b
                   WHERE b.split_idx = r.split_idx AND b.attempt < r.attempt)) / 1000) AS BIGINT) AS paused_ms
FROM r LEFT JOIN c ON c.split_idx = r.split_idx AND c.attempt = r.attempt
JOIN n ON n.split_idx = r.split_idx AND n.attempt = r.attempt
"""
