"""Lines of a stream are visible in whole micro-batches, and each of them once."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventide.plans import lines
from eventide.session import scratch_path
from eventide.sources.tables import write_in_order
from eventide.streaming.published_lines import LineWriter, WrittenLines, start_published_lines
from eventide.streaming.sinks import run_until_done
from helpers import assert_matches_sql


def visible(out):
    """The lines that a program sees which reads all folders but hidden ones."""
    found = []
    for folder, inner, names in os.walk(out.removeprefix("file:")):
        inner[:] = [name for name in inner if not name.startswith("_")]
        for name in names:
            if not name.startswith("."):
                with open(os.path.join(folder, name), encoding="utf-8", newline="\n") as file:
                    found += file.read().splitlines()
    return sorted(found)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_read_is_printed(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(lines.published_reads_job(spark, data_dir), data_dir, lines.PUBLISHED_READS_SQL)


def test_failed_batch_leaves_no_visible_line(spark):
    run = scratch_path(spark, "publish-test")
    path = write_in_order(spark.range(40), f"{run}/input", "id", 20)

    def print_all(fails):
        stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(path)
        # Rows of the second batch go to several tasks, one of which fails.
        line = F.when(F.lit(fails) & (F.col("id") == 39), F.raise_error(F.lit("failure made for the test")))
        stream = stream.repartition(4, "id").withColumn("line", F.coalesce(line, F.concat(F.lit("é"), "id")))
        run_until_done(start_published_lines(stream, f"{run}/lines", f"{run}/checkpoint",
                                             trigger={"availableNow": True}))

    with pytest.raises(StreamingQueryException):
        print_all(True)
    first = visible(f"{run}/lines")
    assert 0 < len(first) < 40 and "é39" not in first
    print_all(False)
    assert visible(f"{run}/lines") == sorted(f"é{i}" for i in range(40))
    assert spark.read.text(f"{run}/lines").count() == 40


def test_batch_published_before_a_crash_is_not_repeated(spark, tmp_path):
    for _ in range(2):
        file = tmp_path / "task.txt"
        file.write_text("one\ntwo\n", encoding="utf-8")
        LineWriter(str(tmp_path / "out")).commit([WrittenLines(str(file)), WrittenLines(None)], 0)
        assert visible(str(tmp_path / "out")) == ["one", "two"] and not file.exists()
