"""Live statistics in event-time order over sources that each have a watermark.

A source's watermark is the largest event time it has sent, less a delay. The
group's watermark is the least of all sources', so the slowest one leads and
none of its events are lost to a faster one. An event behind the group's
watermark when it arrives is late. The others wait until the watermark has
passed them. They are then counted in order of event time, which nothing that
comes later can change.

Events must arrive in order of position, in any number of micro-batches. Each
saves, under its batch id, the sources' times, the waiting events and the keys'
statistics, and reads those of the batch before.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.keys import prefixed_key
from eventide.operators import scan, stats
from eventide.operators.scan import Measure
from eventide.operators.validate import reject_reason
from eventide.streaming.batches import BATCH_COLUMN, previous_state, read_batches, write_batch
from eventide.streaming.sinks import CHECKPOINT_INTERVAL

WAITING = "seq long, bucket string, event_ts timestamp, random long, us long"
STATISTICS = "bucket string, count long, min long, max long"
_EARLIEST = -(1 << 62)


def _group_watermark(reached: list[Column]) -> Column:
    """The least of the sources' times; null until each has one."""
    if not reached:
        return F.lit(None).cast("long")
    least = F.least(*reached) if len(reached) > 1 else reached[0]
    return F.when(reduce(and_, [t.isNotNull() for t in reached]), least)


def with_group_watermark(events: DataFrame, sources: list[str], before: DataFrame | None = None,
                         delay_us: int = 0) -> DataFrame:
    """Add ``group_us``, the watermark (epoch microseconds) that each event meets.

    Only events at smaller positions count. Of the copies of an event, one is
    returned. ``before`` is one row with the times ``s0, s1, ...`` that the
    sources had reached already.
    """
    names = [f"s{i}" for i in range(len(sources))]
    us = F.unix_micros("event_ts") - F.lit(delay_us)
    rows = events.withColumn("all", F.lit(0)).withColumns(
        {f"at_{n}": F.when(F.col("source") == s, us) for n, s in zip(names, sources)})
    seed = None if before is None else before.select(F.lit(0).alias("all"), *names)
    rows = scan.running(rows, ["all"], "seq", [Measure(n, "max", f"at_{n}") for n in names],
                        frame="exclusive", seed=seed, drop_copies=True)
    return rows.withColumn("group_us", _group_watermark([F.col(n) for n in names])).drop(
        "all", *names, *[f"at_{n}" for n in names])


def _release(ready: DataFrame, statistics: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Count events that no later one can precede, write their rows, and return the new statistics."""
    rows = stats.running_stats(ready, "bucket", "random", order="us", ties=("seq",), keep=("event_ts",),
                               seed=statistics, key_is_text=True)
    write_batch(rows.select("seq", "bucket", "event_ts", "random", "count", "min", "max"), f"{out}/rows", batch_id)
    return stats.merge_stats(statistics, stats.keyed_stats(ready, order="us", key_is_text=True))


def start_event_time_statistics(stream: DataFrame, out: str, checkpoint: str, sources: list[str], *,
                                delay_us: int = 0, trigger: dict | None = None) -> StreamingQuery:
    """Start the statistics of a stream of bucket events from the given sources.

    Below ``out``: ``rows``, one for each event the watermark has passed;
    ``quarantine`` with invalid and late events and the reason; and the saved
    ``reached``, ``waiting`` and ``statistics``. Copies of a position count once
    if they come in one batch. :func:`release_waiting` ends the input.
    """
    spark = stream.sparkSession
    names = [f"s{i}" for i in range(len(sources))]

    def state(name: str, batch_id: int, schema: str) -> DataFrame:
        return previous_state(spark, f"{out}/{name}", batch_id, lambda: spark.createDataFrame([], schema))

    def run(batch: DataFrame, batch_id: int) -> None:
        reached = state("reached", batch_id, ", ".join(f"{n} long" for n in names))
        us = F.unix_micros("event_ts")
        late = (us < F.col("group_us")) & F.col("group_us").isNotNull()
        reason = F.coalesce(reject_reason(), F.when(us.isNull(), "event_ts_null"), F.when(late, "late"))
        write_batch(with_group_watermark(batch, sources, reached, delay_us).withColumn("reason", reason),
                    f"{out}/marked", batch_id)
        marked = spark.read.parquet(f"{out}/marked/{BATCH_COLUMN}={batch_id}")
        write_batch(marked.where("reason is not null"), f"{out}/quarantine", batch_id)

        own = marked.agg(*[F.max(F.when(F.col("source") == s, us - delay_us)).alias(n)
                           for n, s in zip(names, sources)])
        write_batch(reached.unionByName(own).agg(*[F.max(n).alias(n) for n in names]), f"{out}/reached", batch_id)
        now = spark.read.parquet(f"{out}/reached/{BATCH_COLUMN}={batch_id}")
        passed = F.coalesce(now.select(_group_watermark([F.col(n) for n in names])).scalar(), F.lit(_EARLIEST))

        new = marked.where("reason is null").select("seq", prefixed_key("bucket").alias("bucket"), "event_ts",
                                                    "random", us.alias("us"))
        waiting = state("waiting", batch_id, WAITING).unionByName(new)
        write_batch(waiting.where(F.col("us") >= passed), f"{out}/waiting", batch_id)
        write_batch(_release(waiting.where(F.col("us") < passed), state("statistics", batch_id, STATISTICS),
                             out, batch_id), f"{out}/statistics", batch_id)

    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": CHECKPOINT_INTERVAL})).start())


def release_waiting(spark: SparkSession, out: str) -> None:
    """Count the events that still wait: the input has ended. Once more gives the same rows."""
    last = read_batches(spark, f"{out}/reached").agg(F.max(BATCH_COLUMN)).first()[0]
    if last is not None:
        waiting, statistics = (spark.read.parquet(f"{out}/{name}/{BATCH_COLUMN}={last}")
                               for name in ("waiting", "statistics"))
        _release(waiting, statistics, out, last + 1)
