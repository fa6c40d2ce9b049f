"""Records read from seeded splits: deduplication after restarts, audits and progress.

A record is a ``(split_idx, seq)`` position. After a restart the reader reads
again from its last completed checkpoint with a higher ``attempt``, so a
position can have several rows; the row with the highest attempt, then the
latest ``read_at``, is the one that counts. Grouping is always on
``(split_idx, seq)`` first, which spreads even a split holding most rows
evenly over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.keys import floor_div, remainder_key
from eventide.functions.lcg import next_int_at
from eventide.operators import scan
from eventide.operators.scan import Measure
from eventide.sources.splits import last_completed_checkpoints

POSITION = ["split_idx", "seq"]


def _latest_reading() -> F.Column:
    return F.struct("attempt", "read_at")


def dedupe_reads(reads: DataFrame) -> DataFrame:
    """One row per position with the last reading's number and the read history."""
    return reads.groupBy(*POSITION).agg(
        F.max_by("number", _latest_reading()).alias("number"),
        F.min("attempt").alias("first_attempt"),
        F.max("attempt").alias("last_attempt"),
        F.count(F.lit(1)).alias("reads"),
        F.coalesce(F.min("number") != F.max("number"), F.lit(False)).alias("conflicting"))


def replay_records(reads: DataFrame) -> DataFrame:
    """Counted-once records ``split_idx, seq, number``, including null numbers."""
    return reads.groupBy(*POSITION).agg(F.max_by("number", _latest_reading()).alias("number"))


def latest_reads(reads: DataFrame) -> DataFrame:
    """The row of each position that counts, with all columns of a read."""
    row = F.struct("number", "attempt", "read_at")
    return reads.groupBy(*POSITION).agg(F.max_by(row, _latest_reading()).alias("r")).select(*POSITION, "r.*")


def keyed_records(records: DataFrame) -> DataFrame:
    """Records with a number, keyed by signed remainder and formatted as printed lines."""
    kept = records.where(F.col("number").isNotNull())
    key = remainder_key("number")
    line = F.concat(F.col("split_idx").cast("string"), F.lit(": "), key, F.lit("="),
                    F.col("number").cast("string"))
    return kept.select("split_idx", "seq", "number", key.alias("key"), line.alias("line"))


def key_stats(records: DataFrame) -> DataFrame:
    """Count, min and max of the numbers per replay key (at most 19 keys)."""
    kept = records.where(F.col("number").isNotNull())
    return kept.groupBy(remainder_key("number").alias("key")).agg(
        F.count(F.lit(1)).alias("count"), F.min("number").alias("min"),
        F.max("number").alias("max"))


def duplicate_report(reads: DataFrame) -> DataFrame:
    """Per split: reads, distinct positions, repeats, distinct attempts, restarts, read span.

    Distinct positions and attempts are counted from their own ``distinct``
    (spread by position, not by split) and joined back on the split, one row
    per split on each side.
    """
    totals = reads.groupBy("split_idx").agg(
        F.count(F.lit(1)).alias("reads"), F.min("attempt").alias("__lo"),
        F.max("attempt").alias("__hi"), F.min("read_at").alias("first_read"),
        F.max("read_at").alias("last_read"))
    positions = (reads.select(*POSITION).distinct().groupBy("split_idx")
                 .agg(F.count(F.lit(1)).alias("positions")))
    attempts = (reads.select("split_idx", "attempt").where(F.col("attempt").isNotNull())
                .distinct().groupBy("split_idx").agg(F.count(F.lit(1)).alias("attempts")))
    joined = totals.join(positions, "split_idx").join(attempts, "split_idx", "left")
    return joined.select(
        "split_idx", "reads", "positions",
        (F.col("reads") - F.col("positions")).alias("repeated_reads"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        (F.col("__hi") - F.col("__lo")).cast("int").alias("restarts"),
        "first_read", "last_read")


def gap_report(reads: DataFrame, rows_per_chunk: int = scan.ROWS_PER_CHUNK) -> DataFrame:
    """Runs of positions never read between a split's first and last position read."""
    positions = reads.select(*POSITION).distinct()
    prev = scan.running(positions, ["split_idx"], "seq", [Measure("prev", "max", "seq")],
                        frame="exclusive", rows_per_chunk=rows_per_chunk,
                        sizes=reads)
    gaps = prev.where(F.col("seq") - F.col("prev") > 1)
    return gaps.select("split_idx", (F.col("prev") + 1).alias("first_missing"),
                       (F.col("seq") - 1).alias("last_missing"),
                       (F.col("seq") - F.col("prev") - 1).alias("missing"))


def sequence_audit(reads: DataFrame, splits: DataFrame) -> DataFrame:
    """Rows whose number is null, differs from the generator, or whose split is unknown."""
    seeds = splits.select("split_idx", F.col("seed").alias("__seed"))
    joined = reads.join(seeds, "split_idx", "left")
    expected = F.when(F.col("__seed").isNotNull(), next_int_at("__seed", "seq"))
    checked = joined.withColumn("expected", expected)
    problem = (F.when(F.col("number").isNull(), F.lit("null"))
               .when(F.col("__seed").isNull(), F.lit("unknown_split"))
               .when(F.col("number") != F.col("expected"), F.lit("mismatch")))
    return (checked.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("split_idx", "seq", "attempt", "read_at", "number", "expected", "problem"))


def read_progress(reads: DataFrame) -> DataFrame:
    """Per split: furthest position, lag behind the furthest split, last read, attempts."""
    per_split = reads.groupBy("split_idx").agg(
        F.max("seq").alias("max_seq"), F.max("read_at").alias("last_read"),
        F.max("attempt").alias("attempts"))
    furthest = per_split.select(F.max("max_seq")).scalar()
    return per_split.select("split_idx", "max_seq", (furthest - F.col("max_seq")).alias("lag"),
                            "last_read", "attempts")


def checkpoint_health(checkpoints: DataFrame) -> DataFrame:
    """Per split: checkpoints by status and the longest completed duration in ms."""
    status = F.col("status")
    done = (status == "completed") & F.col("completed_at").isNotNull()
    took = floor_div(F.unix_micros("completed_at") - F.unix_micros("triggered_at"), 1000)
    return checkpoints.groupBy("split_idx").agg(
        F.count_if(status == "completed").alias("completed"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "expired").alias("expired"),
        F.count_if(~status.isin("completed", "failed", "expired") | status.isNull())
        .alias("other"),
        F.max(F.when(done, took)).alias("longest_ms"),
        F.max("completed_at").alias("last_completed_at"))


def restart_plan(checkpoints: DataFrame, reads: DataFrame, at) -> DataFrame:
    """For a restart at instant ``at``: per split, where it resumes and what it reads again."""
    seen = reads.where(F.col("read_at") <= at).select(*POSITION).distinct()
    resume = last_completed_checkpoints(checkpoints, before=at).select(
        "split_idx", "checkpoint_id", F.col("position").alias("resume_position"))
    joined = seen.join(resume, "split_idx", "left")
    again = F.col("resume_position").isNull() | (F.col("seq") >= F.col("resume_position"))
    return joined.groupBy("split_idx").agg(
        F.max("checkpoint_id").alias("checkpoint_id"),
        F.max("resume_position").alias("resume_position"),
        F.max("seq").alias("last_read_seq"),
        F.count_if(again).alias("replay_count"))
