"""Repair, catching up and audits of the replay job, and its lines printed once over restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventide.plans import recovery, replay
from eventide.session import scratch_path
from eventide.sources.split_stream import SplitReader
from eventide.sources.splits import dense_positions
from eventide.sources.tables import read_stream, read_table
from helpers import assert_matches_sql, rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (recovery.replay_repair, recovery.REPLAY_REPAIR_SQL), (recovery.replay_catch_up, recovery.REPLAY_CATCH_UP_SQL),
    (recovery.restart_audit, recovery.RESTART_AUDIT_SQL), (replay.replay_job, replay.REPLAY_JOB_SQL)])
def test_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_one_long_split_is_the_work_of_many_tasks(spark):
    ranges = spark.createDataFrame([(1, 0, 99_999), (2, 5, 5), (3, 4, 3)], "split_idx int, first long, last long")
    out = dense_positions(ranges, block=1000)
    assert rows(out.where("split_idx > 1")) == {(2, 5): 1}
    long = out.where("split_idx = 1")
    assert long.agg(F.count("*"), F.count_distinct("seq"), F.max("seq")).first()[:] == (100_000, 100_000, 99_999)
    assert long.groupBy(F.spark_partition_id()).count().count() > 1


def failing_at(batch: int):
    """Fails once after a batch was written and before it is committed."""
    failed = []

    def after_write(batch_id):
        if batch_id == batch and not failed:
            failed.append(batch_id)
            raise RuntimeError("failure injected for the test")
    return after_write


def test_replay_job_prints_each_record_once_over_restarts(spark, small_dir):
    folder, out = scratch_path(spark, "reads"), scratch_path(spark, "printed")
    read_table(spark, small_dir, "split_reads").repartition(4).write.parquet(folder)
    fail = failing_at(1)
    with pytest.raises(StreamingQueryException):
        replay.print_replay(spark, read_stream(spark, folder, "split_reads", 1), out, after_write=fail)
    got = replay.print_replay(spark, read_stream(spark, folder, "split_reads", 1), out, after_write=fail)
    assert spark.read.parquet(f"{out}/reads").select("batch_id").distinct().count() == 4
    assert_matches_sql(got, small_dir, replay.REPLAY_JOB_SQL)
    assert rows(spark.read.text(f"{out}/lines").select("value")) == rows(got.select("line"))


def test_catching_up_survives_a_failure(spark, small_dir):
    tables = [read_table(spark, small_dir, t) for t in ("split_reads", "split_checkpoints", "source_splits")]
    out, fail = scratch_path(spark, "catch-up"), failing_at(0)
    with pytest.raises(StreamingQueryException):
        recovery.catch_up(spark, *tables, out, after_write=fail)
    got = recovery.catch_up(spark, *tables, out, after_write=fail)
    assert_matches_sql(got, small_dir, recovery.REPLAY_CATCH_UP_SQL)
    assert spark.read.text(f"{out}/lines").count() == got.count()


def test_splits_advance_from_their_own_positions():
    reader = SplitReader({"starts": '{"3": 10, "5": 0, "8": 4000000}', "end": "3000000"})
    start, end = reader.initialOffset(), reader.latestOffset()
    assert end == {"3": 3_000_000, "5": 3_000_000, "8": 4_000_000}
    parts = [p.value for p in reader.partitions(start, end)]
    assert [p[0] for p in parts] == [3, 3, 3, 5, 5, 5]
    assert sum(len(b) for p in reader.partitions(start, end) for b in reader.read(p)) == 6_000_000 - 10
    slow = SplitReader({"starts": '{"1": 7}', "end": "100", "rate": "0.001", "since": "9e12"})
    assert slow.latestOffset() == {"1": 7} and slow.partitions({"1": 7}, {"1": 7}) == []
