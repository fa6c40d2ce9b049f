"""The statistics job as one program with two modes that share a store.

``--bounded`` counts the history before a cut in silence and saves each key's
state with the cut. ``--unbounded`` starts from that state and prints one record
for every live event. Both leave their results in the store: ``state``, and
``live`` with the rows, the printed lines and the quarantined events.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.lines import statistics_line
from eventide.operators.snapshot import cut_position, state_before
from eventide.session import scratch_path
from eventide.sources.tables import STAT_SNAPSHOT, read_stream, read_table, table_glob
from eventide.streaming.sinks import read_written, run_until_done
from eventide.streaming.statistics import STATE_COLUMNS, start_live_statistics

DEFAULT_CUT = datetime(2026, 3, 6, tzinfo=timezone.utc)


def count_history(spark: SparkSession, data_dir: str, store: str, cut: datetime = DEFAULT_CUT) -> None:
    """Save the state of every key before ``cut``. The store must not have one yet."""
    events = read_table(spark, data_dir, "bucket_events")
    state_before(events, cut_position(events, cut)).write.parquet(f"{store}/state")


def count_live(spark: SparkSession, stream: DataFrame, store: str, trigger: dict | None = None) -> DataFrame:
    """Go on from the saved state: every live event of ``stream`` with its key's statistics and line.

    ``line`` is the printed record. Its max is the latest value, as the job
    always printed it, while the column ``max`` is the true maximum. Started
    again on the same store, the job continues where it stopped.
    """
    schema = [f for f in STAT_SNAPSHOT if f.name in STATE_COLUMNS]
    state = spark.read.schema(type(STAT_SNAPSHOT)(schema)).parquet(f"{store}/state")
    run_until_done(start_live_statistics(stream, f"{store}/live", f"{store}/checkpoint", snapshot=state,
                                         printed_max="random", trigger=trigger or {"availableNow": True}))
    rows = read_written(spark, f"{store}/live/rows")
    return rows.select("seq", "bucket", "random", "count", "min", "max", statistics_line(mx="random").alias("line"))


def run(spark: SparkSession, data_dir: str, argument: str, store: str,
        cut: datetime = DEFAULT_CUT) -> DataFrame | None:
    """The job's entry point. ``argument`` is ``--bounded`` (returns no rows) or ``--unbounded``."""
    if argument == "--bounded":
        return count_history(spark, data_dir, store, cut)
    if argument == "--unbounded":
        return count_live(spark, read_stream(spark, table_glob(data_dir, "bucket_events"), "bucket_events"), store)
    raise ValueError(f"the argument must be --bounded or --unbounded, not {argument!r}")


def statistics_job(spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Both modes after one another, on a new store."""
    store = scratch_path(spark, "statistics")
    run(spark, data_dir, "--bounded", store, cut)
    return run(spark, data_dir, "--unbounded", store)


STATISTICS_SQL = """
WITH cut AS (SELECT coalesce(min(seq) FILTER (WHERE arrived_at >= TIMESTAMPTZ '2026-03-06 00:00:00+00'),
                             max(seq) + 1) AS c FROM bucket_events),
e AS (SELECT DISTINCT seq, 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, random FROM bucket_events
      WHERE bucket BETWEEN 0 AND 999 AND random BETWEEN 0 AND 1000000),
r AS (SELECT *, count(*) OVER w AS count, min(random) OVER w AS min, max(random) OVER w AS max
      FROM e WINDOW w AS (PARTITION BY bucket ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, 'Statistics{bucket=' || bucket || ', count=' || count || ', min=' || min || ', max=' || random || '}' AS line
FROM r WHERE seq >= (SELECT c FROM cut)
"""
