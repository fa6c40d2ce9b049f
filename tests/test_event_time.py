"""Statistics by event time over several sources, and a faulty source taken out again."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.plans import corrections, event_time
from eventide.session import scratch_path
from eventide.sources.tables import read_stream, read_table, write_in_order
from eventide.streaming.event_time import with_group_watermark
from helpers import assert_matches_sql, rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (event_time.event_time_statistics, event_time.EVENT_TIME_SQL),
    (corrections.statistics_rollback, corrections.STATISTICS_ROLLBACK_SQL)])
def test_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_any_number_of_batches_gives_the_same_rows(spark, small_dir):
    events = read_table(spark, small_dir, "bucket_events")
    folder, out = scratch_path(spark, "in-order"), scratch_path(spark, "event-time")
    files = write_in_order(events, folder, "seq", -(-events.count() // 4))
    sources = sorted(r.source for r in events.dropna(subset="source").select("source").distinct().collect())
    stream = read_stream(spark, files, "bucket_events", max_files_per_trigger=1)
    got = event_time.count_in_event_time(spark, stream, sources, out)
    released = spark.read.parquet(f"{out}/rows").groupBy("batch_id").count().collect()
    assert len(released) == 5 and all(r["count"] for r in released)
    assert_matches_sql(got, small_dir, event_time.EVENT_TIME_SQL)


def test_a_slow_source_loses_no_rows(spark):
    # Made-up events: "slow" runs an hour behind "fast", and only one is behind its own source.
    ms = [(0, "fast", 7200), (1, "slow", 3600), (2, "fast", 7201), (3, "slow", 3601), (4, "slow", 3590), (5, None, 3601)]
    events = spark.createDataFrame(ms, "seq long, source string, s long").select(
        "seq", F.lit(1).cast("long").alias("bucket"), F.col("seq").alias("random"),
        F.timestamp_seconds("s").alias("event_ts"), "source", F.timestamp_seconds("s").alias("arrived_at"))
    folder, out = scratch_path(spark, "two-sources"), scratch_path(spark, "event-time")
    events.write.parquet(folder)
    got = event_time.count_in_event_time(spark, read_stream(spark, folder, "bucket_events"), ["fast", "slow"], out)
    assert {r["seq"]: r["count"] for r in got.collect()} == {1: 1, 3: 2, 5: 3, 0: 4, 2: 5}
    late = spark.read.parquet(f"{out}/quarantine")
    assert [(r["seq"], r["reason"]) for r in late.collect()] == [(4, "late")]


@pytest.mark.parametrize("rows_per_chunk", [2, 1 << 20])
def test_copies_of_an_event_are_dropped_while_its_watermark_is_found(spark, monkeypatch, rows_per_chunk):
    # Made-up events: positions 1 and 3 were delivered more than once.
    sent = [(0, "a", 10), (1, "b", 5), (1, "b", 5), (2, "a", 11), (3, "b", 8), (3, "b", 8), (3, "b", 8), (4, None, 9)]
    events = spark.createDataFrame(sent, "seq long, source string, s long").select(
        "seq", "source", F.timestamp_seconds("s").alias("event_ts"))
    monkeypatch.setitem(scan.running.__kwdefaults__, "rows_per_chunk", rows_per_chunk)
    got = with_group_watermark(events, ["a", "b"]).select("seq", "group_us").collect()
    assert sorted(map(tuple, got)) == [(0, None), (1, None), (2, 5_000_000), (3, 5_000_000), (4, 8_000_000)]


def test_nothing_is_removed_without_a_fault(spark, odd_dir):
    events = read_table(spark, odd_dir, "bucket_events")
    later = datetime(2030, 1, 1, tzinfo=timezone.utc)
    out = corrections.roll_back(spark, events, scratch_path(spark, "no-fault"), since=later)
    other = corrections.roll_back(spark, events, scratch_path(spark, "no-source"), source="none")
    assert rows(out) == rows(other) and out.agg(F.sum("removed")).first()[0] == 0
