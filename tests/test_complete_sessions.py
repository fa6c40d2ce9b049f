"""Sessions that no late event is lost from: merged from pieces, and live for any batching."""

import pytest
from pyspark.sql import functions as F

from eventide.operators import sessions
from eventide.plans import complete_sessions as plans
from eventide.plans.sessions import SESSION_JOB_SQL, SESSIONIZE_SQL
from eventide.session import scratch_path
from eventide.sources.tables import read_stream, read_table
from helpers import assert_matches_sql, rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (plans.session_job_stream, SESSION_JOB_SQL), (plans.session_stream_final, SESSIONIZE_SQL),
    (plans.session_upsert, plans.SESSION_UPSERT_SQL)])
def test_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("rows_per_chunk", [3, 1 << 20])
def test_pieces_merge_to_the_sessions_of_all_events(spark, odd_dir, rows_per_chunk):
    events = read_table(spark, odd_dir, "bucket_events").withColumn("part", F.hash("seq") % 3)
    whole = sessions.sessionize(events, "bucket", "event_ts", 50, aggregates=plans.VALUES)
    parts = [sessions.sessionize(events.where(F.col("part") == i), "bucket", "event_ts", 50, aggregates=plans.VALUES)
             for i in (-2, -1, 0, 1, 2)]
    pieces = parts[0]
    for part in parts[1:]:
        pieces = pieces.unionByName(part)
    merged = sessions.merge_sessions(pieces, 50, aggregates=plans.VALUES, rows_per_chunk=rows_per_chunk)
    assert rows(merged) == rows(whole)


def test_sessions_cut_by_chunks_merge_to_whole_ones(spark, odd_dir):
    events = read_table(spark, odd_dir, "bucket_events")
    whole, cut = (sessions.sessionize(events, "bucket", "event_ts", 5000, aggregates=plans.VALUES, rows_per_chunk=3,
                                      whole=w) for w in (True, False))
    assert cut.count() > whole.count()
    assert rows(sessions.merge_sessions(cut, 5000, aggregates=plans.VALUES)) == rows(whole)
    # Grouping into lists would sort all events twice again.
    assert "ObjectHashAggregate" not in whole._jdf.queryExecution().executedPlan().toString()


def test_a_long_saved_session_takes_in_what_lies_in_later_chunks(spark):
    # One session over many chunks, a piece inside it, and one that starts a gap after its end.
    spans = [("k", 0, 1050, 30), ("k", 600, 650, 1), ("k", 1050, 1100, 1)] + [("k", 2000 + 100 * i, 2050 + 100 * i, 1)
                                                                              for i in range(20)]
    pieces = spark.createDataFrame(spans, "key string, a long, b long, count long").select(
        "key", F.timestamp_millis("a").alias("start"), F.timestamp_millis("b").alias("end"), "count")
    merged = sessions.merge_sessions(pieces, 50, rows_per_chunk=1)
    got = merged.select(F.unix_millis("start"), F.unix_millis("end"), "count").collect()
    assert sorted(map(tuple, got)) == [(0, 1050, 31)] + [s[1:] for s in spans[2:]]


def test_merging_reads_its_input_once_for_the_sessions(spark):
    # A hot key is cut into chunks; the pieces are still scanned and shuffled by one branch only.
    folder = scratch_path(spark, "pieces")
    spark.range(40).select(F.lit("hot").alias("key"), F.timestamp_millis(F.col("id") * 100).alias("start"),
                           F.timestamp_millis(F.col("id") * 100 + 50).alias("end"),
                           F.lit(1).cast("long").alias("count")).write.parquet(folder)
    merged = sessions.merge_sessions(spark.read.parquet(folder), 50, rows_per_chunk=5)
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1 and merged.count() == 40


def test_a_late_event_extends_and_joins_saved_sessions(spark):
    events = spark.createDataFrame([(1, 0), (2, 80), (3, 40), (4, 500), (5, 300)], "seq long, ms long").select(
        "seq", F.lit(1).cast("long").alias("bucket"), F.lit(None).cast("long").alias("random"),
        F.lit("a").alias("source"), F.timestamp_millis("ms").alias("event_ts"))
    out = plans.upsert_late_events(spark, events, scratch_path(spark, "late-events"))
    got = {r["ms"]: (r["end_ms"], r["count"], r["change"]) for r in out.select(
        F.unix_millis("start").alias("ms"), F.unix_millis("end").alias("end_ms"), "count", "change").collect()}
    assert got == {0: (130, 3, "changed"), 80: (130, 1, "removed"), 300: (350, 1, "added"), 500: (550, 1, "same")}


def test_shuffled_files_one_batch_each_with_a_restart(spark, small_dir):
    ticks = read_table(spark, small_dir, "ticks")
    folder, store = scratch_path(spark, "tick-files"), scratch_path(spark, "tick-sessions")
    ticks.where("tick_id % 5 > 0").repartition(3, F.hash("tick_id")).write.parquet(f"{folder}/0")
    stream = read_stream(spark, f"{folder}/*", "ticks", max_files_per_trigger=1)
    first = plans.tick_session_stream(spark, stream, store).count()
    # The rest, and some ticks delivered once more.
    ticks.where("tick_id % 5 < 2").write.parquet(f"{folder}/1")
    stream = read_stream(spark, f"{folder}/*", "ticks", max_files_per_trigger=1)
    out = plans.tick_session_stream(spark, stream, store)
    assert first > 0
    assert spark.read.parquet(f"{store}/open").select("batch_id").distinct().count() >= 4
    assert_matches_sql(out, small_dir, SESSION_JOB_SQL)
    assert rows(spark.read.text(f"{store}/lines").select("value")) == rows(out.select("line"))
