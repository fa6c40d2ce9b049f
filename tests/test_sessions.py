"""Gap sessions: the exact-gap rule, touching windows, ticks, and the stream form."""

import pytest
from pyspark.sql import functions as F

from eventide.functions.keys import epoch_millis, instant_hash_key
from eventide.operators import sessions
from eventide.plans import events as event_plans
from eventide.plans import sessions as plans
from eventide.sources.generators import periodic_ticks
from eventide.sources.tables import read_table
from helpers import assert_matches_sql


def _one_key(spark, millis):
    return spark.createDataFrame([("k", m, 1) for m in millis], "key string, ms long, v long") \
        .withColumn("ts", F.timestamp_millis("ms"))


def _bounds(out):
    return sorted((r["start"].timestamp() * 1000, r["end"].timestamp() * 1000, r["count"])
                  for r in out.collect())


@pytest.mark.parametrize("chunk", [1, 2, 1 << 20])
def test_exact_gap_starts_a_new_session(spark, chunk):
    out = sessions.sessionize(_one_key(spark, [0, 10, 59, 109, 200]), "key", "ts", 50,
                              rows_per_chunk=chunk)
    assert _bounds(out) == [(0, 109, 3), (109, 159, 1), (200, 250, 1)]


@pytest.mark.parametrize("chunk", [2, 1 << 20])
def test_events_are_read_once_for_the_sessions(spark, small_dir, chunk):
    events = read_table(spark, small_dir, "bucket_events")
    out = sessions.sessionize(events, "bucket", "event_ts", 50, rows_per_chunk=chunk)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_sessions_are_sorted_by_number_not_text(spark, small_dir):
    plan = plans.session_stats_table(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Plans are printed from the result down: the text is made after the windows.
    assert 0 < plan.index("bucket-") < plan.index("Window") and plan.count("bucket-") == 1


def test_touching_windows_merge_when_asked(spark):
    out = sessions.sessionize(_one_key(spark, [0, 10, 59, 109, 200]), "key", "ts", 50,
                              merge_touching=True)
    assert _bounds(out) == [(0, 159, 4), (200, 250, 1)]


def test_equal_instants_share_a_session(spark):
    out = sessions.sessionize(_one_key(spark, [0, 100, 100, 149]), "key", "ts", 50)
    assert _bounds(out) == [(0, 50, 1), (100, 199, 3)]


def test_spark_session_window_form_agrees(spark):
    df = _one_key(spark, [0, 10, 59, 109, 200])
    strict = sessions.session_window_groups(df, "key", "ts", 50)
    touching = sessions.session_window_groups(df, "key", "ts", 50, merge_touching=True)
    assert _bounds(strict) == [(0, 109, 3), (109, 159, 1), (200, 250, 1)]
    assert _bounds(touching) == [(0, 159, 4), (200, 250, 1)]


def test_thousand_ticks(spark):
    ticks = periodic_ticks(spark, 1704067200000, 10, 1000)
    keyed = ticks.select(instant_hash_key(epoch_millis("ts")).alias("key"), "ts")
    strict = sessions.sessionize(keyed, "key", "ts", 50,
                                 aggregates={"n": ("count", None)}).collect()
    touching = sessions.sessionize(keyed, "key", "ts", 50, merge_touching=True,
                                   aggregates={"n": ("count", None)}).collect()
    assert len({r["key"] for r in strict}) == 5
    assert (len(strict), max(r["n"] for r in strict)) == (473, 4)
    assert (len(touching), max(r["n"] for r in touching)) == (150, 28)


def test_generated_tick_job(spark, small_dir):
    out = plans.generated_tick_sessions(spark, small_dir).collect()
    assert len(out) == 473
    assert out[0]["line"].startswith("Output: KV{key-")


@pytest.mark.parametrize("job,sql", [
    (plans.event_time_table, plans.EVENT_TIME_SQL),
    (plans.instant_key_table, plans.INSTANT_KEY_SQL),
    (plans.periodic_ticks_table, plans.PERIODIC_TICKS_SQL),
    (plans.sessionize_table, plans.SESSIONIZE_SQL),
    (plans.sessionize_touching_table, plans.SESSIONIZE_TOUCHING_SQL),
    (plans.session_stats_table, plans.SESSION_STATS_SQL),
    (plans.session_job, plans.SESSION_JOB_SQL),
    (plans.tick_gap_table, plans.TICK_GAP_SQL),
    (event_plans.value_stats_table, event_plans.VALUE_STATS_SQL),
    (event_plans.running_stats_table, event_plans.RUNNING_STATS_SQL),
    (event_plans.backfill_resume_table, event_plans.BACKFILL_RESUME_SQL),
    (event_plans.sessions_table, event_plans.SESSIONS_SQL),
    (plans.session_sizes_table, plans.SESSION_SIZES_SQL),
])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_session_sizes_sum_to_distinct_ticks(spark, small_dir):
    sizes = plans.session_sizes_table(spark, small_dir)
    total = sizes.select(F.sum(F.col("size") * F.col("sessions"))).first()[0]
    ticks = spark.read.parquet(f"{small_dir}/ticks.parquet").select("tick_id").distinct().count()
    assert total == ticks


@pytest.mark.parametrize("merge_touching,op", [(False, ">="), (True, ">")])
def test_sessions_spanning_many_chunks(spark, odd_dir, merge_touching, op):
    # Tiny chunks: most sessions of the hot key cross chunk borders.
    events = spark.read.parquet(f"{odd_dir}/bucket_events.parquet")
    out = sessions.sessionize(events, F.concat(F.lit("bucket-"), F.col("bucket").cast("string")),
                              "event_ts", 50, merge_touching=merge_touching, rows_per_chunk=40,
                              aggregates={"count": ("count", None), "values": ("values", "random")})
    out = out.withColumnRenamed("key", "bucket")
    sql = plans._sessions_sql(op, plans._VALUES)
    assert_matches_sql(out, odd_dir, sql)


def test_sessions_of_a_large_key_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sessions.scan, "ROWS_PER_CHUNK", 100)
    events = spark.range(4000).select((F.col("id") % 1).alias("k"), F.timestamp_millis(F.col("id") * 100).alias("at"))
    out = sessions.sessionize(events, "k", "at", rows_per_chunk=100).groupBy(F.spark_partition_id()).count()
    assert out.agg(F.sum("count"), F.max("count") < 400).first() == (4000, True)
