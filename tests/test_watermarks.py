"""Per-source watermarks, lateness and drift on the eight-row example."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators import watermarks
from eventide.plans import watermarks as plans
from helpers import assert_matches_sql

ROWS = [(0, "A", 0), (1, "B", 0), (2, "A", 30), (3, "B", 90), (4, "A", 20), (5, "A", 30),
        (6, "B", 91), (7, "B", 200)]


@pytest.fixture
def events(spark):
    return spark.createDataFrame(ROWS, "seq long, source string, s long") \
        .withColumn("event_ts", F.timestamp_seconds("s"))


def test_bounded_watermark_example(events):
    out = watermarks.bounded_watermark(events, rows_per_chunk=2).orderBy("seq").collect()
    wm = [None if r["watermark"] is None else int(r["watermark"].timestamp()) for r in out]
    assert wm == [None, None, 0, 0, 30, 30, 90, 91]
    assert [r["is_late"] for r in out] == [None, None, False, False, True, False, False, False]


def test_alignment_and_drift_example(events):
    held = watermarks.watermark_alignment(events).orderBy("seq").collect()
    assert [r["held"] for r in held] == [False] * 6 + [True, True]
    drift = {r["source"]: r for r in watermarks.source_drift(events).collect()}
    assert drift["B"]["drift_ms"] == 170_000 and drift["B"]["held_rows"] == 2
    assert drift["A"]["group_watermark"].replace(tzinfo=timezone.utc).timestamp() == 30


@pytest.mark.parametrize("job,sql", [
    (plans.bounded_watermark_table, plans.BOUNDED_WATERMARK_SQL),
    (plans.late_row_quarantine_job, plans.LATE_ROWS_SQL),
    (plans.on_time_stats_table, plans.ON_TIME_STATS_SQL),
    (plans.alignment_table, plans.ALIGNMENT_SQL),
    (plans.drift_table, plans.DRIFT_SQL),
])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_approx_key_count_within_five_percent(spark, odd_dir):
    approx = plans.approx_keys_table(spark, odd_dir)
    exact = (spark.read.parquet(f"{odd_dir}/bucket_events.parquet")
             .where("source IS NOT NULL AND bucket IS NOT NULL AND event_ts IS NOT NULL")
             .groupBy("source", F.to_date("event_ts").alias("day"))
             .agg(F.countDistinct("bucket").alias("exact"), F.count(F.lit(1)).alias("n")))
    joined = approx.join(exact, ["source", "day"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r["rows"] == r["n"]
        assert abs(r["approx_keys"] - r["exact"]) <= 0.05 * r["exact"]
