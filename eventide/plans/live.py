"""Streaming jobs run to completion over the tables read as streams.

Each function starts its stream with an ``availableNow`` trigger on a fresh
checkpoint below the shared checkpoint folder, waits for it, and returns what
the stream wrote. In production the same ``start_*`` functions run with a
10-second processing-time trigger on a long-lived checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.replay import keyed_records
from eventide.plans import statistics
from eventide.session import scratch_path
from eventide.sources import generators
from eventide.sources import splits as split_source
from eventide.sources.tables import read_stream, read_table, table_glob
from eventide.streaming import sessions as stream_sessions_mod
from eventide.streaming.batches import BATCH_COLUMN, read_batches
from eventide.streaming.sinks import read_written, run_until_done, start_recoverable_write
from eventide.streaming.statistics import (STATE_COLUMNS, start_key_totals,
                                           start_live_statistics)

AVAILABLE_NOW = {"availableNow": True}
LIVE_COLUMNS = ["seq", "bucket", "random", "count", "min", "max"]


def event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket events read as a stream with their declared schema."""
    return read_stream(spark, table_glob(data_dir, "bucket_events"), "bucket_events")


def run_live_statistics(spark: SparkSession, stream: DataFrame, snapshot: DataFrame | None,
                        validate: bool, out: str, checkpoint: str,
                        after_write=None) -> DataFrame:
    q = start_live_statistics(stream, out, checkpoint, snapshot=snapshot, validate=validate,
                              trigger=AVAILABLE_NOW, after_write=after_write)
    run_until_done(q)
    return read_written(spark, f"{out}/rows").select(*LIVE_COLUMNS)


def running_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statistics of every event, computed on the table read as a stream."""
    run = scratch_path(spark, "running-stream")
    return run_live_statistics(spark, event_stream(spark, data_dir), None, False,
                               f"{run}/out", f"{run}/checkpoint")


def statistics_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbounded mode: live events resumed from the saved snapshot, one row per event."""
    run = scratch_path(spark, "live")
    snapshot = read_table(spark, data_dir, "stat_snapshot")
    return run_live_statistics(spark, event_stream(spark, data_dir), snapshot, True,
                               f"{run}/out", f"{run}/checkpoint")


STATISTICS_LIVE_SQL = """
WITH cut AS (SELECT max(cut_seq) AS c FROM stat_snapshot),
live AS (SELECT DISTINCT seq, 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, random
         FROM bucket_events
         WHERE seq >= (SELECT c FROM cut) AND bucket BETWEEN 0 AND 999
           AND random BETWEEN 0 AND 1000000),
run AS (SELECT *, count(*) OVER w AS n, min(random) OVER w AS mn, max(random) OVER w AS mx
        FROM live WINDOW w AS (PARTITION BY bucket ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.seq, r.bucket, r.random, CAST(coalesce(s.count, 0) + r.n AS BIGINT) AS count,
       CASE WHEN s.min IS NULL THEN r.mn ELSE least(s.min, r.mn) END AS min,
       CASE WHEN s.max IS NULL THEN r.mx ELSE greatest(s.max, r.mx) END AS max
FROM run r LEFT JOIN stat_snapshot s ON r.bucket = s.bucket
"""


def state_history(spark: SparkSession, out: str) -> DataFrame:
    """Every per-key state version a live statistics run saved below ``out``.

    One row per key per version, with the ``batch_id`` that saved it and the
    version's ``cut_seq``. Version ``N`` is the state after batch ``N``; a
    replayed batch overwrote its own version, so each batch appears once.
    """
    return read_batches(spark, f"{out}/state").select(BATCH_COLUMN, *STATE_COLUMNS)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbounded mode, audited: the state versions the live run saved, one per batch.

    The last version is the snapshot a later run resumes from; the earlier
    ones show how each key's state and the cut moved batch by batch.
    """
    run = scratch_path(spark, "snapshot-history")
    snapshot = read_table(spark, data_dir, "stat_snapshot")
    run_live_statistics(spark, event_stream(spark, data_dir), snapshot, True,
                        f"{run}/out", f"{run}/checkpoint")
    return state_history(spark, f"{run}/out")


def statistics_live_restart(spark: SparkSession, data_dir: str, runs: int = 4) -> DataFrame:
    """Live statistics stopped and restarted on one checkpoint as events keep arriving.

    The events arrive as ``runs`` ranges of positions. After each, the job runs
    until it has read everything and stops. All runs together emit what one
    uninterrupted run does.
    """
    run = scratch_path(spark, "live-restart")
    snapshot = read_table(spark, data_dir, "stat_snapshot")
    events = read_table(spark, data_dir, "bucket_events")
    ends = events.select(F.percentile_approx("seq", [i / runs for i in range(1, runs)])).first()[0] or []
    arrival = sum((F.col("seq") > end).cast("int") for end in ends)
    for i in range(runs):
        events.where(arrival == i).write.parquet(f"{run}/input/{i}")
        rows = run_live_statistics(spark, read_stream(spark, f"{run}/input/*", "bucket_events"),
                                   snapshot, True, f"{run}/out", f"{run}/checkpoint")
    return rows


def live_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's totals kept by a streaming aggregate; the latest table version."""
    run = scratch_path(spark, "key-totals")
    q = start_key_totals(event_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint",
                         trigger=AVAILABLE_NOW)
    run_until_done(q)
    versions = read_batches(spark, f"{run}/out")
    last = versions.select(F.max(BATCH_COLUMN)).scalar()
    return versions.where(F.col(BATCH_COLUMN) == last).select("bucket", "count", "min", "max")


def recoverable_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket events written from a stream to a table, each batch exactly once."""
    run = scratch_path(spark, "recoverable")
    q = start_recoverable_write(event_stream(spark, data_dir), f"{run}/out",
                                f"{run}/checkpoint", trigger=AVAILABLE_NOW)
    run_until_done(q)
    return read_written(spark, f"{run}/out")


def session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the event stream emitted as the watermark passes their end.

    Sessions still open when the input ends are not emitted (the watermark has
    not passed them); data behind the watermark for expired windows is dropped.
    """
    run = scratch_path(spark, "session-stream")
    sessions_ = stream_sessions_mod.stream_sessions(event_stream(spark, data_dir))
    q = (sessions_.writeStream.outputMode("append").format("parquet")
         .option("path", f"{run}/out").option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start())
    run_until_done(q)
    return spark.read.parquet(f"{run}/out")


def _bucket_types(spark, data_dir):
    schema = read_table(spark, data_dir, "bucket_events").schema
    return {c: schema[c].dataType for c in ("seq", "bucket", "random")}


def generated_stream(spark: SparkSession, data_dir: str, rows_per_second: int = 5,
                     runs: int = 2) -> DataFrame:
    """The generated event stream, one second of rows per batch, across ``runs`` restarts."""
    run = scratch_path(spark, "generated-stream")
    types = _bucket_types(spark, data_dir)
    for _ in range(runs):
        stream = generators.generate_batches(spark, rows_per_second)
        stream = stream.select(*[F.col(c).cast(t) for c, t in types.items()])
        run_until_done(start_recoverable_write(stream, f"{run}/out", f"{run}/checkpoint",
                                               trigger=AVAILABLE_NOW))
    return read_written(spark, f"{run}/out")


def seeded_splits_stream(spark: SparkSession, data_dir: str, n_splits: int = 1024,
                         count: int = 10, runs: int = 2) -> DataFrame:
    """The seeded split stream run in ``runs`` restarts until every split reaches ``count``."""
    run = scratch_path(spark, "splits-stream")
    splits = read_table(spark, data_dir, "source_splits")
    per_batch = -(-n_splits * count // runs)
    for _ in range(runs):
        stream = split_source.seeded_splits_stream(spark, splits, n_splits,
                                                   rows_per_batch=per_batch)
        run_until_done(start_recoverable_write(stream, f"{run}/out", f"{run}/checkpoint",
                                               trigger=AVAILABLE_NOW))
    return read_written(spark, f"{run}/out").where(F.col("seq") < count)


def replay_generated(spark: SparkSession, data_dir: str, n_splits: int = 10,
                     count: int = 300, runs: int = 2) -> DataFrame:
    """The replay job on the seeded stream: ten splits keyed, printed as text lines.

    The stream stops and restarts on its checkpoint ``runs`` times. Each record
    is written once as a row, and once as a line of a text folder.
    """
    run = scratch_path(spark, "replay-stream")
    splits = read_table(spark, data_dir, "source_splits")
    per_batch = -(-n_splits * count // runs)
    for _ in range(runs):
        stream = keyed_records(split_source.seeded_splits_stream(
            spark, splits, n_splits, rows_per_batch=per_batch))
        stream = stream.select("split_idx", "seq", "number", "key", "line")
        run_until_done(start_recoverable_write(stream, f"{run}/rows", f"{run}/checkpoint",
                                               trigger=AVAILABLE_NOW, lines=f"{run}/lines"))
    return read_written(spark, f"{run}/rows").where(F.col("seq") < count)


MODES = ("bounded", "unbounded")


def statistics_job(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    """The statistics job's entry point: ``bounded`` backfill or ``unbounded`` live mode."""
    if mode == "bounded":
        return statistics.backfill_job(spark, data_dir)
    if mode == "unbounded":
        return statistics_live(spark, data_dir)
    raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def statistics_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics job run in bounded mode, as its entry point selects it."""
    return statistics_job(spark, data_dir, "bounded")
