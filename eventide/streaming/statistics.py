"""Live statistics on a stream: one output row per event, state kept across batches.

Within a batch the running values come from the same skew-safe scan as the
batch job (:func:`eventide.operators.stats.running_stats`), seeded by the
state the previous batch saved. The state is a statistics snapshot, including
its cut, so an event at a position already inside the state is never counted
twice, and the stream equals the table for any batching in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import snapshot as snap
from eventide.operators import stats
from eventide.operators.lines import statistics_line
from eventide.operators.validate import dedupe_by, quarantined_rows, valid_rows
from eventide.streaming.batches import (BATCH_COLUMN, batch_path, drop_old_versions, previous_state,
                                        read_batches, write_batch)

CHECKPOINT_INTERVAL = "10 seconds"
STATE_COLUMNS = ["bucket", "count", "min", "max", "cut_seq"]


def _empty_state(batch: DataFrame) -> DataFrame:
    spark = batch.sparkSession
    return spark.createDataFrame([], "bucket string, count bigint, min bigint, max bigint, "
                                     "cut_seq bigint")


def _all_rows_state(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Next state when every row counts (no validation, copies separate)."""
    merged = stats.merge_stats(state.select("bucket", "count", "min", "max"),
                               stats.keyed_stats(rows))
    return merged.withColumn("cut_seq", F.lit(None).cast("long"))


def _behind(batch: DataFrame, batch_id: int, out: str, start, cut) -> DataFrame:
    """Valid rows that came after the state had passed their position, copies apart.

    ``start`` is the first run's cut: rows before it are in the snapshot. Rows
    between it and ``cut`` were either emitted by an earlier batch or missed.
    Only a batch that has such rows reads what earlier ones emitted.
    """
    missed = dedupe_by(valid_rows(batch.where((F.col("seq") >= start) & (F.col("seq") < cut))), "seq")
    if missed.isEmpty():
        return missed.withColumn("reason", F.lit("behind_state"))
    emitted = (read_batches(batch.sparkSession, f"{out}/rows")
               .where(F.col(BATCH_COLUMN) < batch_id).select("seq"))
    return missed.join(emitted, "seq", "left_anti").withColumn("reason", F.lit("behind_state"))


def live_batch(batch: DataFrame, batch_id: int, out: str, *, initial: Callable[[], DataFrame],
               validate: bool, printed_max: str = "max", after_write: Callable[[int], None] | None = None) -> None:
    """Process one micro-batch: emit running rows, then save the next state version.

    With ``validate`` the batch follows the live statistics rules: invalid rows
    go to a quarantine, copies of one position count once and positions before
    the snapshot's cut are skipped. A row that arrives after the state has
    passed its position can no longer be counted in order; it goes to the
    quarantine as ``behind_state``. Without ``validate`` every row counts as
    given.
    """
    spark = batch.sparkSession
    state = previous_state(spark, f"{out}/state", batch_id, initial)
    if validate:
        cut = F.coalesce(stats.cut_of(state), F.lit(-(1 << 62)))
        refused = quarantined_rows(batch)
        if batch_id > 0:
            start = F.coalesce(stats.cut_of(initial()), F.lit(-(1 << 62)))
            refused = refused.unionByName(_behind(batch, batch_id, out, start, cut))
        write_batch(refused, f"{out}/quarantine", batch_id)
        events = dedupe_by(valid_rows(batch.where(F.col("seq") >= cut)), "seq")
        rows = stats.running_stats(events, seed=state)
        nxt = snap.upsert(state.withColumn("cut_seq", F.coalesce("cut_seq", cut)), batch)
    else:
        rows = stats.running_stats(batch, seed=state)
        nxt = _all_rows_state(state, batch)
    rows = rows.select("seq", "bucket", "random", "count", "min", "max")
    write_batch(rows, f"{out}/rows", batch_id)
    written = spark.read.parquet(batch_path(f"{out}/rows", batch_id))
    write_batch(written.select(statistics_line(mx=printed_max).alias("value")), f"{out}/lines", batch_id,
                fmt="text")
    write_batch(nxt.select(*STATE_COLUMNS), f"{out}/state", batch_id)
    if after_write is not None:
        after_write(batch_id)


def start_live_statistics(stream: DataFrame, out: str, checkpoint: str, *,
                          snapshot: DataFrame | None = None, validate: bool = True,
                          printed_max: str = "max",
                          trigger: dict | None = None, keep_states: int | None = None,
                          after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the live statistics job on a stream of bucket events.

    ``snapshot`` seeds the state on the first batch only; on a restart the
    query resumes from its checkpoint and the last saved state version. Output
    below ``out``: ``rows`` (typed), ``lines`` (text, one per row),
    ``quarantine`` and ``state``, each one folder per batch. Lines show the
    column ``printed_max`` as max; ``random`` gives the key's latest value.
    With ``keep_states`` (2 or more), only so many of the state versions that
    this start saves stay; without it, all do.
    """
    saved: list[int] = []

    def initial(batch=None):
        if snapshot is not None:
            return snapshot.select(*STATE_COLUMNS)
        return _empty_state(stream)

    def run(batch: DataFrame, batch_id: int) -> None:
        live_batch(batch, batch_id, out, initial=initial, validate=validate,
                   printed_max=printed_max, after_write=after_write)
        if keep_states is not None:
            saved.append(batch_id)
            drop_old_versions(batch.sparkSession, f"{out}/state", saved, keep_states)

    trigger = trigger or {"processingTime": CHECKPOINT_INTERVAL}
    return (stream.writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_key_totals(stream: DataFrame, out: str, checkpoint: str, *,
                     trigger: dict | None = None, keep_states: int | None = None) -> StreamingQuery:
    """Keep each key's latest count, min and max, upserting changed keys per batch.

    The aggregation is Spark's own streaming aggregate in update mode (JVM
    state store); each batch's changed keys replace their rows in the next
    version of the output table. ``keep_states`` is as in :func:`start_live_statistics`.
    """
    totals = stats.keyed_stats(stream)
    saved: list[int] = []

    def run(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        prev = previous_state(spark, out, batch_id,
                              lambda: spark.createDataFrame([], changed.schema))
        kept = prev.join(changed.select("bucket"), prev["bucket"].eqNullSafe(changed["bucket"]),
                         "left_anti")
        write_batch(kept.unionByName(changed), out, batch_id)
        if keep_states is not None:
            saved.append(batch_id)
            drop_old_versions(spark, out, saved, keep_states)

    trigger = trigger or {"processingTime": CHECKPOINT_INTERVAL}
    return (totals.writeStream.outputMode("update").foreachBatch(run)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
