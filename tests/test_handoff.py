"""The statistics job's two modes: history in silence, then live records from the saved state."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.plans import handoff
from eventide.session import scratch_path
from eventide.sources.tables import read_stream, read_table
from helpers import assert_matches_sql, rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_both_modes_match_one_count_of_everything(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(handoff.statistics_job(spark, data_dir), data_dir, handoff.STATISTICS_SQL)


def test_bounded_mode_saves_one_row_per_key_and_emits_nothing(spark, small_dir):
    store = scratch_path(spark, "handoff")
    assert handoff.run(spark, small_dir, "--bounded", store) is None
    state = spark.read.parquet(f"{store}/state")
    assert state.columns == ["bucket", "count", "min", "max", "cut_seq"]
    assert state.count() == state.select("bucket").distinct().count() > 0
    assert state.select("cut_seq").distinct().count() == 1


@pytest.mark.parametrize("argument", ["bounded", "", "--both", None])
def test_other_arguments_are_refused(spark, small_dir, argument):
    with pytest.raises(ValueError):
        handoff.run(spark, small_dir, argument, "unused")


def test_a_later_cut_only_removes_rows(spark, odd_dir):
    early = rows(handoff.statistics_job(spark, odd_dir, datetime(2026, 3, 4, tzinfo=timezone.utc)))
    late = rows(handoff.statistics_job(spark, odd_dir, datetime(2026, 3, 7, tzinfo=timezone.utc)))
    never = rows(handoff.statistics_job(spark, odd_dir, datetime(2030, 1, 1, tzinfo=timezone.utc)))
    assert late and not late - early and len(early) > len(late) and not never


def test_live_mode_continues_on_its_store_in_any_file_order(spark, small_dir):
    store = scratch_path(spark, "handoff")
    handoff.run(spark, small_dir, "--bounded", store)
    events = read_table(spark, small_dir, "bucket_events")
    middle = events.select(F.percentile_approx("seq", 0.9)).first()[0]
    events.where(F.col("seq") <= middle).repartition(5).write.parquet(f"{store}/input/0")
    first = handoff.count_live(spark, read_stream(spark, f"{store}/input/*", "bucket_events"), store).count()
    events.where(F.col("seq") > middle).repartition(3).write.parquet(f"{store}/input/1")
    both = handoff.count_live(spark, read_stream(spark, f"{store}/input/*", "bucket_events"), store)
    assert 0 < first < both.count()
    assert_matches_sql(both, small_dir, handoff.STATISTICS_SQL)
    lines = spark.read.text(f"{store}/live/lines").select("value")
    assert rows(lines) == rows(both.select("line"))
