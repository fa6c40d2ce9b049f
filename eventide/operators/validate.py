"""Binding raw events to the typed record, quarantine reasons, and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Valid ranges of the statistics record: keys 0..999, values 0..1,000,000.
BUCKET_RANGE = (0, 999)
RANDOM_RANGE = (0, 1_000_000)


def reject_reason(bucket: str = "bucket", random: str = "random",
                  bucket_range: tuple[int, int] = BUCKET_RANGE,
                  random_range: tuple[int, int] = RANDOM_RANGE) -> Column:
    """First failing check of a row, or null for a valid row.

    Order: 'bucket_null', 'bucket_range', 'random_null', 'random_range'.
    """
    b, r = F.col(bucket), F.col(random)
    return (F.when(b.isNull(), F.lit("bucket_null"))
            .when(~b.between(*bucket_range), F.lit("bucket_range"))
            .when(r.isNull(), F.lit("random_null"))
            .when(~r.between(*random_range), F.lit("random_range")))


def conform(df: DataFrame, **ranges) -> DataFrame:
    """Every row with a ``reason`` column: null when valid, else the first failing check."""
    return df.withColumn("reason", reject_reason(**ranges))


def valid_rows(df: DataFrame, **ranges) -> DataFrame:
    """Rows that pass every check of :func:`reject_reason`."""
    return df.where(reject_reason(**ranges).isNull())


def quarantined_rows(df: DataFrame, **ranges) -> DataFrame:
    """Rows that fail a check, with the reason."""
    return conform(df, **ranges).where(F.col("reason").isNotNull())


def dedupe_by(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key`` value, for inputs whose equal-key rows are full copies.

    A hash aggregate on the key: the shuffle is spread by the key itself, so it
    is even however skewed any other column is.
    """
    return df.dropDuplicates([key])
