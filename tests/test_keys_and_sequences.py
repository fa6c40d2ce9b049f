"""Key functions, instant hashes and seeded sequences against brute-force values."""

import pytest
from pyspark.sql import functions as F

from eventide.functions.keys import instant_hash, instant_hash_key, prefixed_key, remainder_key
from eventide.functions.lcg import next_int_at
from eventide.sources.splits import seeded_splits


def java_random_ints(seed, n):
    """Brute force: java.util.Random(seed).nextInt() n times."""
    s = (seed ^ 0x5DEECE66D) & ((1 << 48) - 1)
    out = []
    for _ in range(n):
        s = (s * 0x5DEECE66D + 0xB) & ((1 << 48) - 1)
        v = s >> 16
        out.append(v - (1 << 32) if v >= 1 << 31 else v)
    return out


def test_known_split_values(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (0, 2), (1, 0), (2, 3), (9, 4), (1023, 0),
                                (0, 999)], "s int, k long")
    got = [r[0] for r in df.select(next_int_at("s", "k")).collect()]
    assert got == [-1155484576, -723955400, 1033096058, -1155869325, 17850135, -987437778,
                   -1239744586, 773025053]


@pytest.mark.parametrize("seed", [0, 7, -3, 123456789012, -(1 << 62)])
def test_sequence_matches_brute_force(spark, seed):
    expect = java_random_ints(seed, 300)
    df = spark.range(300).select(next_int_at(F.lit(seed), "id").alias("n"), "id")
    assert [r["n"] for r in df.orderBy("id").collect()] == expect


def test_seeded_splits_do_not_depend_on_partitioning(spark):
    splits = spark.createDataFrame([(i,) for i in range(0, 12, 2)], "split_idx int")
    a = seeded_splits(spark, splits, n_splits=10, count=50)
    b = seeded_splits(spark, splits.repartition(7), n_splits=10, count=50).repartition(3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == 5 * 50
    assert {r["split_idx"] for r in a.collect()} == {0, 2, 4, 6, 8}


def test_remainder_keys_keep_the_sign(spark):
    df = spark.createDataFrame([(-13,), (-10,), (7,), (-2147483648,), (None,)], "n int")
    assert [r[0] for r in df.select(remainder_key("n")).collect()] == \
        ["key--3", "key-0", "key-7", "key--8", None]


def test_prefixed_key(spark):
    df = spark.createDataFrame([(7,), (-1,), (65535,), (None,)], "b long")
    assert [r[0] for r in df.select(prefixed_key("b")).collect()] == \
        ["bucket-7", "bucket--1", "bucket-65535", None]


def test_instant_hash_examples(spark):
    ms = [0, 1704067200000, 1704067200010, 1704067200020, 1704067200030, 1706000000000]
    df = spark.createDataFrame([(m,) for m in ms], "ms long")
    out = df.select(instant_hash("ms").alias("h"), instant_hash_key("ms").alias("k")).collect()
    assert [r["h"] for r in out] == [885211, -1033930905, -1033930911, -1033930893, -1033930899,
                                     898869096]
    assert [r["k"] for r in out] == ["key-1", "key--5", "key--1", "key--3", "key--9", "key-6"]
