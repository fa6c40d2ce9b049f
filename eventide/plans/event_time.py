"""The statistics job in event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import scratch_path
from eventide.sources.tables import read_stream, read_table, table_glob
from eventide.streaming.event_time import release_waiting, start_event_time_statistics
from eventide.streaming.sinks import read_written, run_until_done


def count_in_event_time(spark: SparkSession, stream: DataFrame, sources: list[str], out: str) -> DataFrame:
    """Run the job on a stream until its end, which releases all waiting events."""
    run_until_done(start_event_time_statistics(stream, out, f"{out}/checkpoint", sources,
                                               trigger={"availableNow": True}))
    release_waiting(spark, out)
    return read_written(spark, f"{out}/rows").select("seq", "bucket", "event_ts", "random", "count", "min", "max")


def event_time_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statistics of the bucket events by event time, led by the slowest source."""
    events = read_table(spark, data_dir, "bucket_events")
    # The producing systems are few, whatever the number of events.
    sources = [r.source for r in events.where("source is not null").select("source").distinct().collect()]
    return count_in_event_time(spark, read_stream(spark, table_glob(data_dir, "bucket_events"), "bucket_events"),
                               sorted(sources), scratch_path(spark, "event-time"))


EVENT_TIME_SQL = """
WITH d AS (SELECT DISTINCT seq, bucket, random, source, event_ts FROM bucket_events),
n AS (SELECT source FROM d WHERE source IS NOT NULL GROUP BY source),
w AS (SELECT d.seq, n.source, max(CASE WHEN d.source = n.source THEN event_ts END)
        OVER (PARTITION BY n.source ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
      FROM d CROSS JOIN n),
g AS (SELECT seq, CASE WHEN count(reached) = count(*) THEN min(reached) END AS met FROM w GROUP BY seq),
t AS (SELECT seq, 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, event_ts, random FROM d JOIN g USING (seq)
      WHERE bucket BETWEEN 0 AND 999 AND random BETWEEN 0 AND 1000000 AND event_ts IS NOT NULL
        AND NOT coalesce(event_ts < met, false))
SELECT seq, bucket, timezone('UTC', event_ts) AS event_ts, random, count(*) OVER k AS count, min(random) OVER k AS min,
       max(random) OVER k AS max
FROM t WINDOW k AS (PARTITION BY bucket ORDER BY event_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
