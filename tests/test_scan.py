"""The chunked prefix scan gives exactly the plain window's running values."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.operators.scan import Measure, running
from eventide.sources.tables import read_table
from helpers import rows

MEASURES = [Measure("count", "count"), Measure("min", "min", "random"),
            Measure("max", "max", "random"), Measure("latest", "latest", "random")]


def plain(df, frame):
    w = Window.partitionBy("bucket").orderBy("seq")
    w = {"rows": w.rowsBetween(Window.unboundedPreceding, 0),
         "inclusive": w.rangeBetween(Window.unboundedPreceding, 0),
         "exclusive": w.rangeBetween(Window.unboundedPreceding, -1)}[frame]
    return df.select("seq", "bucket", "random",
                     F.count(F.lit(1)).over(w).alias("count"), F.min("random").over(w).alias("min"),
                     F.max("random").over(w).alias("max"),
                     F.last("random", True).over(w).alias("latest"))


@pytest.mark.parametrize("frame", ["rows", "inclusive", "exclusive"])
@pytest.mark.parametrize("rows_per_chunk", [37, 1 << 20])
def test_matches_plain_window_on_odd_rows(spark, odd_dir, frame, rows_per_chunk):
    # Odd rows: null buckets and values, copies, and one very hot bucket.
    df = read_table(spark, odd_dir, "bucket_events").select("seq", "bucket", "random")
    got = running(df, ["bucket"], "seq", MEASURES, frame=frame, rows_per_chunk=rows_per_chunk)
    assert rows(got) == rows(plain(df, frame))


def test_seed_precedes_rows_and_seed_only_keys_emit_nothing(spark):
    df = spark.createDataFrame([(5, "a", 7), (6, "a", None), (7, "b", 1)],
                               "seq long, bucket string, random long")
    seed = spark.createDataFrame([("a", 3, 3, 9), ("c", 1, 4, 4)],
                                 "bucket string, count long, min long, max long")
    got = running(df, ["bucket"], "seq", [Measure("count", "count"),
                                          Measure("min", "min", "random"),
                                          Measure("max", "max", "random")], seed=seed,
                  rows_per_chunk=1)
    assert sorted(tuple(r) for r in got.collect()) == [
        (5, "a", 7, 4, 3, 9), (6, "a", None, 5, 3, 9), (7, "b", 1, 1, 1, 1)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq long, bucket string, random long")
    assert running(df, ["bucket"], "seq", MEASURES[:1]).count() == 0


def test_an_outlying_position_leaves_the_chunks_even(spark):
    df = spark.range(100_000).union(spark.range(10**12, 10**12 + 1)).select(
        F.col("id").alias("seq"), F.lit("hot").alias("bucket"), (F.col("id") % 97).alias("random"))
    sizes = scan.with_chunks(df, ["bucket"], "seq", 1000).groupBy("__chunk").count()
    largest, chunks = sizes.agg(F.max("count"), F.count("*")).first()
    assert largest <= 2000 and chunks >= 90
    got = running(df, ["bucket"], "seq", MEASURES, rows_per_chunk=1000)
    assert got.exceptAll(plain(df, "rows").select(got.columns)).count() == 0


def test_only_keys_above_the_bound_are_cut(spark):
    df = spark.range(2000).select(F.col("id").alias("t"),
                                  F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"))
    chunks = {r["k"]: r["n"] for r in scan.with_chunks(df, ["k"], "t", 100).groupBy(
        (F.col("k") == 0).alias("k")).agg(F.countDistinct("__chunk").alias("n")).collect()}
    assert chunks[True] >= 15


def test_chunks_of_rows_without_an_order_value(spark):
    df = spark.createDataFrame([(None, "a"), (3, "a")], "t long, k string")
    assert scan.with_chunks(df, ["k"], "t", 1).count() == 2


def test_chunks_are_cut_at_plain_numbers(spark):
    # No row carries the quantiles along: they are found once, before the rows are read.
    df = spark.range(1000).select(F.col("id").alias("t"), F.lit("a").alias("k"))
    cut = scan.with_chunks(df, ["k"], "t", 100)
    assert "percentile" not in cut._jdf.queryExecution().analyzed().toString()
    assert cut.select("__chunk").distinct().count() == 10
