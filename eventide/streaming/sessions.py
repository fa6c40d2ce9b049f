"""Sessions on a live stream: each emitted once, when it is complete.

With a bound on lateness that is when the watermark passes its end
(:func:`stream_sessions`). Without one it is when the input ends
(:func:`start_session_pieces`, :func:`complete_sessions`).

A stream cannot run the table form's scans (analytic windows are not
supported on streams), so the first form uses Spark's ``session_window`` with a watermark
in append mode: the state store holds open sessions, a session is emitted
when the watermark passes its end, and rows behind the watermark for expired
windows are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.keys import prefixed_key, truncate_millis
from eventide.operators.sessions import merge_sessions, session_window_groups, sessionize
from eventide.streaming.batches import BATCH_COLUMN, read_batches, write_batch
from eventide.streaming.sinks import CHECKPOINT_INTERVAL


def stream_sessions(stream: DataFrame, *, key: Column | None = None, ts: str = "event_ts",
                    value: str = "random", gap_ms: int = 50, delay_ms: int = 0,
                    merge_touching: bool = False) -> DataFrame:
    """Sessions of a stream of bucket events: ``key, start, end, count, values``."""
    key = key if key is not None else prefixed_key("bucket")
    rows = (stream.where(F.col(ts).isNotNull())
            .select(key.alias("key"), truncate_millis(ts).alias("__t"), F.col(value))
            .withWatermark("__t", f"{int(delay_ms)} milliseconds"))
    return session_window_groups(rows, "key", "__t", gap_ms, merge_touching=merge_touching,
                                 aggregates={"count": F.count(F.lit(1)),
                                             "values": F.sort_array(F.collect_list(value))})


def start_session_pieces(stream: DataFrame, store: str, checkpoint: str, *, key: str, ts: str, gap_ms: int,
                         aggregates: dict[str, tuple[str, str | None]],
                         trigger: dict | None = None) -> StreamingQuery:
    """Collect a stream's events as open sessions, for input in which an event may come any time late.

    No watermark can tell when such a session is complete; only the end of the
    input does. Until then each micro-batch leaves the sessions of its own
    events in ``store``, a replayed batch in place of its first try, and reads
    none of the others. :func:`complete_sessions` joins them.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        pieces = sessionize(batch, key, ts, gap_ms, aggregates=aggregates, whole=False)
        write_batch(pieces, f"{store}/open", batch_id)

    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": CHECKPOINT_INTERVAL})).start())


def complete_sessions(spark: SparkSession, store: str, gap_ms: int,
                      aggregates: dict[str, tuple[str, str | None]]) -> DataFrame:
    """All sessions of the events collected in ``store``, each once: the input has ended."""
    return merge_sessions(read_batches(spark, f"{store}/open").drop(BATCH_COLUMN), gap_ms, aggregates=aggregates)
