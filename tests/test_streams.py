"""Streams equal tables for any batching, and restarts neither lose nor repeat rows."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventide.operators import stats
from eventide.plans import live
from eventide.plans import statistics as stat_plans
from eventide.session import scratch_path
from eventide.sources.generators import generate_batches, generate_table
from eventide.sources.tables import read_stream, read_table
from eventide.streaming.sinks import read_written, run_until_done, start_recoverable_write
from eventide.streaming.statistics import start_live_statistics
from helpers import assert_matches_sql, rows


def write_in_files(spark, df, path, files):
    """Rewrite a table as files of contiguous positions, oldest modification time first."""
    df.repartitionByRange(files, "seq").sortWithinPartitions("seq").write.parquet(path)
    parts = sorted(p for p in os.listdir(path) if p.endswith(".parquet"))
    now = time.time() - len(parts)
    for i, name in enumerate(parts):
        os.utime(os.path.join(path, name), (now + i, now + i))


@pytest.fixture(scope="module")
def split_events(spark, odd_dir):
    path = scratch_path(spark, "split-input")
    write_in_files(spark, read_table(spark, odd_dir, "bucket_events"), path, 4)
    return path


def _run(spark, path, *, snapshot=None, validate=True, fail_after=(), keep_states=None):
    run = scratch_path(spark, "stream-test")
    pending = list(fail_after)

    def after_write(batch_id):
        if pending and batch_id == pending[0]:
            pending.pop(0)
            raise RuntimeError("failure injected for the test")

    for _ in range(len(fail_after) + 1):
        stream = read_stream(spark, path, "bucket_events", max_files_per_trigger=1)
        q = start_live_statistics(stream, f"{run}/out", f"{run}/checkpoint", snapshot=snapshot,
                                  validate=validate, trigger={"availableNow": True},
                                  keep_states=keep_states, after_write=after_write)
        try:
            run_until_done(q)
            break
        except StreamingQueryException:
            continue
    return read_written(spark, f"{run}/out/rows").select(*live.LIVE_COLUMNS), run


def test_running_stream_equals_table_across_batches(spark, odd_dir, split_events):
    got, run = _run(spark, split_events, validate=False)
    batches = spark.read.parquet(f"{run}/out/rows").select("batch_id").distinct().count()
    assert batches == 4
    expect = stats.running_stats(read_table(spark, odd_dir, "bucket_events"))
    assert rows(got) == rows(expect.select(*live.LIVE_COLUMNS))


def test_live_statistics_survive_failures(spark, odd_dir, split_events):
    snapshot = read_table(spark, odd_dir, "stat_snapshot")
    got, _ = _run(spark, split_events, snapshot=snapshot, fail_after=(0, 2))
    assert_matches_sql(got, odd_dir, live.STATISTICS_LIVE_SQL)


def test_state_history_keeps_one_version_per_batch(spark, odd_dir, split_events):
    snapshot = read_table(spark, odd_dir, "stat_snapshot")
    _, run = _run(spark, split_events, snapshot=snapshot, fail_after=(1,))
    history = live.state_history(spark, f"{run}/out")
    assert history.columns == ["batch_id", "bucket", "count", "min", "max", "cut_seq"]
    cuts = {r["batch_id"]: r["cut_seq"] for r in
            history.groupBy("batch_id").agg(F.min("cut_seq").alias("cut_seq"),
                                            F.max("cut_seq").alias("top")).collect()
            if r["cut_seq"] == r["top"]}
    assert sorted(cuts) == [0, 1, 2, 3]
    assert [cuts[b] for b in range(4)] == sorted(cuts.values())
    last = history.where("batch_id = 3").drop("batch_id")
    assert_matches_sql(last, odd_dir, stat_plans.SNAPSHOT_UPSERT_SQL)
    first_keys = history.where("batch_id = 0").count()
    assert first_keys >= snapshot.select("bucket").distinct().count()


def test_old_states_go_and_a_restart_still_finds_its_own(spark, odd_dir, split_events):
    snapshot = read_table(spark, odd_dir, "stat_snapshot")
    got, run = _run(spark, split_events, snapshot=snapshot, keep_states=2)
    assert_matches_sql(got, odd_dir, live.STATISTICS_LIVE_SQL)
    kept = live.state_history(spark, f"{run}/out").select("batch_id").distinct()
    assert sorted(r[0] for r in kept.collect()) == [2, 3]
    got, _ = _run(spark, split_events, snapshot=snapshot, fail_after=(2,), keep_states=2)
    assert_matches_sql(got, odd_dir, live.STATISTICS_LIVE_SQL)


def test_recoverable_write_replays_a_batch_once(spark):
    src = scratch_path(spark, "recover-src")
    for i in range(3):
        spark.createDataFrame([("a", i)], "key string, value long").coalesce(1) \
            .write.parquet(f"{src}/{i}")
        t = time.time() - 10 + i
        for f in os.listdir(f"{src}/{i}"):
            os.utime(f"{src}/{i}/{f}", (t, t))
    run = scratch_path(spark, "recover")
    seen, failed = [], []

    def after_write(batch_id):
        seen.append(batch_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("failure injected for the test")

    for _ in range(2):
        stream = (spark.readStream.schema("key string, value long")
                  .option("maxFilesPerTrigger", 1).parquet(f"{src}/*"))
        q = start_recoverable_write(stream, f"{run}/out", f"{run}/checkpoint",
                                    trigger={"availableNow": True}, after_write=after_write)
        try:
            run_until_done(q)
        except StreamingQueryException:
            continue
    assert seen == [0, 1, 1, 2]
    assert sorted(map(tuple, read_written(spark, f"{run}/out").collect())) == \
        [("a", 0), ("a", 1), ("a", 2)]


def test_generated_stream_equals_table(spark):
    run = scratch_path(spark, "gen")
    for _ in range(3):
        run_until_done(start_recoverable_write(generate_batches(spark, 7), f"{run}/out",
                                               f"{run}/checkpoint",
                                               trigger={"availableNow": True}))
    got = read_written(spark, f"{run}/out")
    assert sorted(r["seq"] for r in got.collect()) == list(range(21))
    assert rows(got) == rows(generate_table(spark, 21))


def test_generated_table_is_reproducible(spark):
    a = generate_table(spark, 5000, seed=3, num_partitions=1)
    b = generate_table(spark, 5000, seed=3, num_partitions=7)
    c = generate_table(spark, 5000, seed=4)
    assert rows(a) == rows(b) and rows(a) != rows(c)
    lo_hi = a.agg(F.min("bucket"), F.max("bucket"), F.min("random"), F.max("random")).first()
    assert 0 <= lo_hi[0] <= lo_hi[1] <= 999 and 0 <= lo_hi[2] <= lo_hi[3] <= 1_000_000


def test_live_key_totals_equal_keyed_stats(spark, odd_dir):
    assert_matches_sql(live.live_key_totals(spark, odd_dir), odd_dir, stat_plans.KEYED_STATS_SQL)


def test_seeded_split_stream_resumes(spark, small_dir):
    from eventide.plans import replay
    got = live.seeded_splits_stream(spark, small_dir, n_splits=16, count=20, runs=3)
    assert rows(got) == rows(replay.seeded_splits_table(spark, small_dir, 16, 20))


def test_statistics_job_modes(spark, small_dir):
    assert live.statistics_job(spark, small_dir, "bounded").count() > 0
    with pytest.raises(ValueError):
        live.statistics_job(spark, small_dir, "sideways")


@pytest.fixture(scope="module")
def reversed_events(spark, small_dir):
    """Four files of ascending positions whose times fall."""
    path = scratch_path(spark, "reversed-input")
    write_in_files(spark, read_table(spark, small_dir, "bucket_events").withColumn("seq", -F.col("seq")),
                   f"{path}-negative", 4)
    for i, name in enumerate(sorted(p for p in os.listdir(f"{path}-negative") if p.endswith(".parquet"))):
        part = spark.read.parquet(f"{path}-negative/{name}").withColumn("seq", -F.col("seq"))
        part.coalesce(1).write.parquet(f"{path}/{i}")
    return f"{path}/*"


def test_order_of_file_times_does_not_matter(spark, small_dir, reversed_events):
    snapshot = read_table(spark, small_dir, "stat_snapshot")
    run = scratch_path(spark, "any-order")
    got = live.run_live_statistics(spark, read_stream(spark, reversed_events, "bucket_events"), snapshot,
                                   True, f"{run}/out", f"{run}/checkpoint")
    assert_matches_sql(got, small_dir, live.STATISTICS_LIVE_SQL)


def test_rows_behind_the_state_are_quarantined(spark, small_dir, reversed_events):
    snapshot = read_table(spark, small_dir, "stat_snapshot")
    run = scratch_path(spark, "behind")
    stream = read_stream(spark, reversed_events, "bucket_events", max_files_per_trigger=1)
    got = live.run_live_statistics(spark, stream, snapshot, True, f"{run}/out", f"{run}/checkpoint")
    refused = spark.read.parquet(f"{run}/out/quarantine").where("reason = 'behind_state'")
    seen = got.select("seq").union(refused.select("seq"))
    whole = live.statistics_live(spark, small_dir).select("seq")
    assert refused.count() > 0
    assert rows(seen) == rows(whole)


def test_replay_lines_are_written_as_text(spark, small_dir):
    got = live.replay_generated(spark, small_dir, n_splits=3, count=20)
    folder = got.inputFiles()[0].split("/rows/")[0]
    lines = spark.read.text(f"{folder}/lines").select("value")
    assert rows(lines) == rows(got.select("line")) and got.count() == 60
    assert got.where("split_idx = 0 and seq = 0").first()["line"] == "0: key--6=-1155484576"


def test_restarts_on_one_checkpoint_equal_one_run(spark, small_dir):
    assert_matches_sql(live.statistics_live_restart(spark, small_dir), small_dir, live.STATISTICS_LIVE_SQL)
