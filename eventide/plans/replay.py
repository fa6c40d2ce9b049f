"""The replay job and reports over seeded splits, reads and reader checkpoints."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import remainder_key
from eventide.operators import replay
from eventide.session import scratch_path
from eventide.sources import splits as split_source
from eventide.sources.tables import read_stream, read_table, table_glob
from eventide.streaming.batches import write_batch
from eventide.streaming.sinks import read_written, run_until_done, start_recoverable_write

DEFAULT_RESTART_AT = datetime(2026, 3, 4, 12, tzinfo=timezone.utc)
REPLAY_SPLITS = 10
REPLAY_COUNT = 300


def _reads(spark, data_dir):
    return read_table(spark, data_dir, "split_reads")


def _splits(spark, data_dir):
    return read_table(spark, data_dir, "source_splits")


def _checkpoints(spark, data_dir):
    return read_table(spark, data_dir, "split_checkpoints")


def seeded_splits_table(spark: SparkSession, data_dir: str, n_splits: int = 1024,
                        count: int = 1000) -> DataFrame:
    """Positions 0..count-1 of the listed splits below ``n_splits``, each seeded by its number."""
    return split_source.seeded_splits(spark, _splits(spark, data_dir), n_splits, count)


# Reference SQL for the seeded sequences steps java.util.Random's generator
# one position per row with a recursive query, independent of the jump-ahead
# the jobs use: multiplier 0x5DEECE66D = 25214903917, addend 11, state modulo
# 2^48 = 281474976710656. The number at seq k is the top 32 bits of the state
# after k + 1 steps, as a signed 32-bit integer.
NUMBER_OF_STATE = ("CAST(CASE WHEN s // 65536 >= 2147483648 THEN s // 65536 - 4294967296 "
                    "ELSE s // 65536 END AS INTEGER)")

SEEDED_SPLITS_SQL = """
WITH RECURSIVE g(split_idx, k, s) AS (
  SELECT split_idx, 0, CAST(xor(CAST(split_idx AS BIGINT), 25214903917) & 281474976710655 AS HUGEINT)
  FROM (SELECT DISTINCT split_idx FROM source_splits WHERE split_idx < 1024)
  UNION ALL
  SELECT split_idx, k + 1, (s * 25214903917 + 11) % 281474976710656 FROM g WHERE k < 1000)
SELECT split_idx, CAST(k - 1 AS BIGINT) AS seq, """ + NUMBER_OF_STATE + """ AS number
FROM g WHERE k >= 1
"""


def resume_splits_table(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The next ``n`` positions of each split after its last completed checkpoint."""
    return split_source.resume_splits(spark, _checkpoints(spark, data_dir),
                                      _splits(spark, data_dir), n)


def sequence_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads whose number is missing or differs from the split's generator."""
    return replay.sequence_audit(_reads(spark, data_dir), _splits(spark, data_dir))


SEQUENCE_AUDIT_SQL = """
WITH RECURSIVE sp AS (
  SELECT s.split_idx, s.seed, max(r.seq) + 1 AS steps
  FROM source_splits s JOIN split_reads r USING (split_idx) GROUP BY s.split_idx, s.seed),
g(split_idx, k, s, steps) AS (
  SELECT split_idx, 0, CAST(xor(seed, 25214903917) & 281474976710655 AS HUGEINT), steps FROM sp
  UNION ALL
  SELECT split_idx, k + 1, (s * 25214903917 + 11) % 281474976710656, steps FROM g WHERE k < steps),
e AS (SELECT split_idx, CAST(k - 1 AS BIGINT) AS seq, """ + NUMBER_OF_STATE + """ AS expected
      FROM g WHERE k >= 1),
c AS (SELECT r.split_idx, r.seq, r.attempt, r.read_at, r.number, e.expected,
             CASE WHEN r.number IS NULL THEN 'null'
                  WHEN r.split_idx IS NULL OR r.split_idx NOT IN
                       (SELECT split_idx FROM source_splits WHERE split_idx IS NOT NULL)
                  THEN 'unknown_split'
                  WHEN r.number <> e.expected THEN 'mismatch' END AS problem
      FROM split_reads r LEFT JOIN e ON r.split_idx = e.split_idx AND r.seq = e.seq)
SELECT * FROM c WHERE problem IS NOT NULL
"""


def gap_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of positions never read, per split."""
    return replay.gap_report(_reads(spark, data_dir))


GAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT split_idx, seq FROM split_reads),
f AS (SELECT split_idx, seq, lag(seq) OVER (PARTITION BY split_idx ORDER BY seq) AS prev FROM p)
SELECT split_idx, prev + 1 AS first_missing, seq - 1 AS last_missing, seq - prev - 1 AS missing
FROM f WHERE seq - prev > 1
"""


def replay_dedupe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per split position with the last reading's number and its read history."""
    return replay.dedupe_reads(_reads(spark, data_dir))


REPLAY_DEDUPE_SQL = """
SELECT split_idx, seq, arg_max_null(number, (attempt, read_at)) AS number,
       min(attempt) AS first_attempt, max(attempt) AS last_attempt, count(*) AS reads,
       coalesce(min(number) <> max(number), false) AS conflicting
FROM split_reads GROUP BY split_idx, seq
"""


def checkpoint_positions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split's last completed checkpoint and the position a restart resumes from."""
    return split_source.last_completed_checkpoints(_checkpoints(spark, data_dir))


CHECKPOINT_POSITIONS_SQL = """
SELECT split_idx, arg_max(checkpoint_id, (coalesce(completed_at, TIMESTAMPTZ '1900-01-01'), position,
                               checkpoint_id)) AS checkpoint_id,
       arg_max(position, (coalesce(completed_at, TIMESTAMPTZ '1900-01-01'), position,
                               checkpoint_id)) AS position,
       timezone('UTC', arg_max_null(completed_at, (coalesce(completed_at, TIMESTAMPTZ '1900-01-01'), position,
                               checkpoint_id))) AS completed_at
FROM split_checkpoints WHERE status = 'completed'
GROUP BY split_idx
"""


RESUME_SPLITS_SQL = """
WITH RECURSIVE c AS (""" + CHECKPOINT_POSITIONS_SQL + """),
sp AS (SELECT c.split_idx, c.checkpoint_id, c.position, s.seed
       FROM c JOIN source_splits s USING (split_idx)),
g(split_idx, checkpoint_id, position, k, s) AS (
  SELECT split_idx, checkpoint_id, position, 0,
         CAST(xor(seed, 25214903917) & 281474976710655 AS HUGEINT) FROM sp
  UNION ALL
  SELECT split_idx, checkpoint_id, position, k + 1, (s * 25214903917 + 11) % 281474976710656
  FROM g WHERE k < position + 100)
SELECT split_idx, checkpoint_id, CAST(k - 1 AS BIGINT) AS seq, """ + NUMBER_OF_STATE + """ AS number
FROM g WHERE k - 1 >= position
"""


def duplicate_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: repeated reads and restarts."""
    return replay.duplicate_report(_reads(spark, data_dir))


DUPLICATE_REPORT_SQL = """
SELECT split_idx, count(*) AS reads, count(DISTINCT seq) AS positions,
       count(*) - count(DISTINCT seq) AS repeated_reads, count(DISTINCT attempt) AS attempts,
       CAST(max(attempt) - min(attempt) AS INTEGER) AS restarts,
       timezone('UTC', min(read_at)) AS first_read, timezone('UTC', max(read_at)) AS last_read
FROM split_reads GROUP BY split_idx
"""


def remainder_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each read with its replay key."""
    return _reads(spark, data_dir).select("split_idx", "seq", "number",
                                          remainder_key("number").alias("key"))


REMAINDER_KEY_SQL = """
SELECT split_idx, seq, number, 'key-' || CAST(number % 10 AS VARCHAR) AS key FROM split_reads
"""


def replay_key_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min and max of the numbers per replay key over counted-once records."""
    return replay.key_stats(replay.replay_records(_reads(spark, data_dir)))


_RECORDS_SQL = """
WITH rec AS (SELECT split_idx, seq, arg_max_null(number, (attempt, read_at)) AS number
             FROM split_reads GROUP BY split_idx, seq)
"""
REPLAY_KEY_STATS_SQL = _RECORDS_SQL + """
SELECT 'key-' || CAST(number % 10 AS VARCHAR) AS key, count(*) AS count, min(number) AS min,
       max(number) AS max FROM rec WHERE number IS NOT NULL GROUP BY 1
"""


def replay_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted-once records with a number, keyed and formatted as printed lines."""
    return replay.keyed_records(replay.replay_records(_reads(spark, data_dir)))


def print_replay(spark: SparkSession, reads: DataFrame, out: str, trigger: dict | None = None,
                 after_write=None) -> DataFrame:
    """Run the replay job on a stream of reads until its end; then print every record once.

    A later attempt may read a record again with another number, so only the end
    of the input tells which counts. Until then every micro-batch saves the
    latest read of each of its records, a replayed batch in place of its first
    try, and the checkpoint saves how far the reads were taken. Below ``out``:
    ``records`` and their text ``lines``, and the ``quarantine`` of records
    without a number. Run again on the same ``out``, the job reads on and
    prints all records anew in place of the old ones.
    """
    run_until_done(start_recoverable_write(reads, f"{out}/reads", f"{out}/checkpoint", prepare=replay.latest_reads,
                                           trigger=trigger or {"availableNow": True}, after_write=after_write))
    write_batch(replay.replay_records(read_written(spark, f"{out}/reads")), f"{out}/all", 0)
    records = read_written(spark, f"{out}/all")
    write_batch(records.where(F.col("number").isNull()), f"{out}/quarantine", 0)
    write_batch(replay.keyed_records(records), f"{out}/records", 0)
    printed = read_written(spark, f"{out}/records")
    write_batch(printed.select(F.col("line").alias("value")), f"{out}/lines", 0, "text")
    return printed


def replay_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The replay job on the recorded reads, read as a stream."""
    return print_replay(spark, read_stream(spark, table_glob(data_dir, "split_reads"), "split_reads"),
                        out or scratch_path(spark, "replay"))


REPLAY_JOB_SQL = _RECORDS_SQL + """
SELECT split_idx, seq, number, 'key-' || CAST(number % 10 AS VARCHAR) AS key,
       CAST(split_idx AS VARCHAR) || ': key-' || CAST(number % 10 AS VARCHAR) || '=' ||
       CAST(number AS VARCHAR) AS line
FROM rec WHERE number IS NOT NULL
"""


def generated_replay_table(spark: SparkSession, data_dir: str, n_splits: int = REPLAY_SPLITS,
                           count: int = REPLAY_COUNT) -> DataFrame:
    """The replay job on the seeded source: ten splits, keyed and formatted."""
    rows = split_source.seeded_splits(spark, _splits(spark, data_dir), n_splits, count)
    return replay.keyed_records(rows)


def restart_table(spark: SparkSession, data_dir: str,
                  at: datetime = DEFAULT_RESTART_AT) -> DataFrame:
    """For a restart at ``at``: each split's resume checkpoint and what it reads again."""
    return replay.restart_plan(_checkpoints(spark, data_dir), _reads(spark, data_dir), F.lit(at))


RESTART_SQL = """
WITH r AS (SELECT DISTINCT split_idx, seq FROM split_reads
           WHERE read_at <= TIMESTAMPTZ '2026-03-04 12:00:00+00'),
c AS (SELECT split_idx, arg_max(checkpoint_id, (completed_at, position, checkpoint_id)) AS checkpoint_id,
             arg_max(position, (completed_at, position, checkpoint_id)) AS resume_position
      FROM split_checkpoints
      WHERE status = 'completed' AND completed_at <= TIMESTAMPTZ '2026-03-04 12:00:00+00'
      GROUP BY split_idx)
SELECT r.split_idx, max(c.checkpoint_id) AS checkpoint_id, max(c.resume_position) AS resume_position,
       max(r.seq) AS last_read_seq,
       count(*) FILTER (WHERE c.resume_position IS NULL OR r.seq >= c.resume_position) AS replay_count
FROM r LEFT JOIN c ON r.split_idx = c.split_idx GROUP BY r.split_idx
"""


def checkpoint_health_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: checkpoints by status and the longest completed one."""
    return replay.checkpoint_health(_checkpoints(spark, data_dir))


CHECKPOINT_HEALTH_SQL = """
SELECT split_idx, count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'expired') AS expired,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'failed', 'expired')) AS other,
       max(CAST(floor((epoch_us(completed_at) - epoch_us(triggered_at)) / 1000) AS BIGINT))
         FILTER (WHERE status = 'completed' AND completed_at IS NOT NULL) AS longest_ms,
       timezone('UTC', max(completed_at)) AS last_completed_at
FROM split_checkpoints GROUP BY split_idx
"""


def read_progress_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each split has been read and its lag behind the furthest split."""
    return replay.read_progress(_reads(spark, data_dir))


READ_PROGRESS_SQL = """
WITH s AS (SELECT split_idx, max(seq) AS max_seq, max(read_at) AS last_read,
                  max(attempt) AS attempts FROM split_reads GROUP BY split_idx)
SELECT split_idx, max_seq, (SELECT max(max_seq) FROM s) - max_seq AS lag,
       timezone('UTC', last_read) AS last_read, attempts FROM s
"""
