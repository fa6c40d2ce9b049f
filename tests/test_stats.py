"""Keyed and running statistics, the literal max, snapshots and resume."""

import pytest
from pyspark.sql import functions as F
from eventide.operators import stats
from eventide.plans import statistics
from helpers import assert_matches_sql

# The nine-event example of the statistics job (seq, bucket, random).
EVENTS = [(0, 0, 5), (1, 0, 9), (2, 1, 0), (3, 0, 3), (4, 2, 4), (5, 0, 7), (6, 1, 1000000),
          (7, 0, 1), (8, 999, 8)]
TRUE_MAX = [5, 9, 0, 9, 4, 9, 1000000, 9, 8]
LATEST = [5, 9, 0, 3, 4, 7, 1000000, 1, 8]


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EVENTS, "seq long, bucket long, random long")


@pytest.mark.parametrize("mode,expected", [("true", TRUE_MAX), ("latest", LATEST)])
def test_running_stats_example(events, mode, expected):
    out = stats.running_stats(events, max_mode=mode, rows_per_chunk=2).orderBy("seq").collect()
    assert [r["max"] for r in out] == expected
    assert [r["count"] for r in out] == [1, 2, 1, 3, 1, 4, 2, 5, 1]
    assert [r["min"] for r in out] == [5, 5, 0, 3, 4, 3, 0, 1, 8]
    assert out[0]["bucket"] == "bucket-0"


def test_keyed_stats_latest_is_last_value(events):
    out = {r["bucket"]: tuple(r)[1:] for r in stats.keyed_stats(events, max_mode="latest").collect()}
    assert out["bucket-0"] == (5, 1, 1)
    assert stats.keyed_stats(events).where("bucket = 'bucket-0'").first()["max"] == 9


def test_group_values_keeps_repeats_and_empty_lists(spark):
    rows = [(0, 3), (0, 3), (0, None), (0, 1), (1, None), (None, 7), (None, 7), (2, 5)]
    rows += [(2, i % 4) for i in range(200)]
    df = spark.createDataFrame(rows, "bucket long, random long")
    got = {r["bucket"]: r["values"] for r in stats.group_values(df).collect()}
    want = {}
    for b, v in rows:
        want.setdefault(None if b is None else f"bucket-{b}", []).extend([] if v is None else [v])
    assert got == {k: sorted(v) for k, v in want.items()}
    assert got["bucket-1"] == []


def test_resume_equals_full_run_after_the_cut(spark, events):
    history = events.where("seq < 5")
    snapshot = stats.keyed_stats(history).withColumn("cut_seq", F.lit(5).cast("long"))
    assert sorted(tuple(r)[:4] for r in snapshot.collect()) == [
        ("bucket-0", 3, 3, 9), ("bucket-1", 1, 0, 0), ("bucket-2", 1, 4, 4)]
    # Shuffled arrival within the live part does not change the result.
    live = events.orderBy(F.desc("seq"))
    resumed = stats.resume_from_snapshot(live, snapshot).orderBy("seq").collect()
    full = stats.running_stats(events).where("seq >= 5").orderBy("seq").collect()
    assert [tuple(r) for r in resumed] == [tuple(r) for r in full]
    assert all(r["bucket"] != "bucket-2" for r in resumed)


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "seq long, bucket long, random long")
    assert stats.keyed_stats(empty).count() == 0
    assert stats.running_stats(empty).count() == 0


def test_keyed_plan_aggregates_before_the_shuffle(spark, small_dir):
    plan = statistics.keyed_stats_table(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "partial_count" in plan and "partial_min" in plan


@pytest.mark.parametrize("job,sql", [
    (statistics.keyed_stats_table, statistics.KEYED_STATS_SQL),
    (statistics.keyed_stats_latest_table, statistics.KEYED_STATS_LATEST_SQL),
    (statistics.running_stats_table, statistics.RUNNING_STATS_SQL),
    (statistics.running_stats_latest_table, statistics.RUNNING_STATS_LATEST_SQL),
    (statistics.prefixed_key_table, statistics.PREFIXED_KEY_SQL),
    (statistics.group_values_table, statistics.GROUP_VALUES_SQL),
    (statistics.reshuffle_table, statistics.RESHUFFLE_SQL),
    (statistics.conform_job, statistics.CONFORM_SQL),
    (statistics.dedupe_job, statistics.DEDUPE_SQL),
    (statistics.backfill_job, statistics.BACKFILL_SQL),
    (statistics.snapshot_upsert_job, statistics.SNAPSHOT_UPSERT_SQL),
    (statistics.snapshot_audit_table, statistics.SNAPSHOT_AUDIT_SQL),
    (statistics.resume_table, statistics.RESUME_SQL),
    (statistics.by_source_table, statistics.BY_SOURCE_SQL),
])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_generated_statistics_laws(spark, small_dir):
    out = statistics.generated_statistics(spark, small_dir, n=200_000, seed=7).collect()
    assert sum(r["count"] for r in out) == 200_000
    assert all(0 <= r["min"] <= r["max"] <= 1_000_000 for r in out)
    assert len(out) == 1000
