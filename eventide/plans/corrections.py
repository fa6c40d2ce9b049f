"""Statistics put right afterwards: a faulty source taken back out."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import prefixed_key
from eventide.operators.snapshot import cut_position, state_before
from eventide.operators.validate import dedupe_by, valid_rows
from eventide.session import scratch_path
from eventide.sources.tables import read_table

FAULTY_SOURCE = "src-02"
FAULTY_SINCE = datetime(2026, 3, 6, tzinfo=timezone.utc)


def roll_back(spark: SparkSession, events: DataFrame, store: str, source: str = FAULTY_SOURCE,
              since: datetime = FAULTY_SINCE) -> DataFrame:
    """Each key's statistics without what ``source`` sent from ``since`` on.

    The state before the fault is saved in ``store`` with its cut. Later events
    are counted once more from there, those of the source apart, and the new
    ``statistics`` are written as a whole. ``old_min`` and ``old_max`` cover the
    ``removed`` events too. A key of which nothing stays has count 0.
    """
    cut = cut_position(events, since)
    state_before(events, cut).write.parquet(f"{store}/state")
    state = spark.read.parquet(f"{store}/state").drop("cut_seq")

    later = dedupe_by(valid_rows(events.where(F.col("seq") >= cut)), "seq")
    stays = ~F.col("source").eqNullSafe(source)
    value = F.col("random")
    kept = F.when(stays, value)
    again = later.groupBy(prefixed_key("bucket").alias("bucket")).agg(
        F.count_if(stays).alias("count"), F.min(kept).alias("min"), F.max(kept).alias("max"),
        F.count_if(~stays).alias("removed"), F.min(value).alias("old_min"), F.max(value).alias("old_max"))
    before = state.select("*", F.lit(0).cast("long").alias("removed"), F.col("min").alias("old_min"),
                          F.col("max").alias("old_max"))
    # Both have one row per key.
    result = before.unionByName(again).groupBy("bucket").agg(
        F.sum("count").alias("count"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.sum("removed").alias("removed"), F.min("old_min").alias("old_min"), F.max("old_max").alias("old_max"))
    result.write.parquet(f"{store}/statistics")
    return spark.read.parquet(f"{store}/statistics")


def statistics_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of all bucket events without the faulty ones of one source."""
    return roll_back(spark, read_table(spark, data_dir, "bucket_events"), scratch_path(spark, "rollback"))


STATISTICS_ROLLBACK_SQL = """
WITH c AS (SELECT min(seq) AS cut FROM bucket_events WHERE arrived_at >= TIMESTAMPTZ '2026-03-06 00:00:00+00'),
e AS (SELECT DISTINCT seq, bucket, random, source FROM bucket_events
      WHERE bucket BETWEEN 0 AND 999 AND random BETWEEN 0 AND 1000000),
m AS (SELECT *, coalesce(source = 'src-02' AND seq >= (SELECT cut FROM c), false) AS gone FROM e)
SELECT 'bucket-' || CAST(bucket AS VARCHAR) AS bucket, count(*) FILTER (WHERE NOT gone) AS count,
       min(random) FILTER (WHERE NOT gone) AS min, max(random) FILTER (WHERE NOT gone) AS max,
       count(*) FILTER (WHERE gone) AS removed, min(random) AS old_min, max(random) AS old_max
FROM m GROUP BY bucket
"""
