"""Declared schemas of the input tables, and readers that enforce them.

Jobs never infer a schema from data: each table is read with its declared
``StructType`` so that a changed file fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType, DoubleType, TimestampNTZType)

from eventide.session import configure


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BUCKET_EVENTS = _schema(("seq", LongType()), ("bucket", LongType()), ("random", LongType()),
                        ("event_ts", TimestampType()), ("source", StringType()),
                        ("arrived_at", TimestampType()))
STAT_SNAPSHOT = _schema(("bucket", StringType()), ("count", LongType()), ("min", LongType()),
                        ("max", LongType()), ("cut_seq", LongType()),
                        ("saved_at", TimestampType()))
SOURCE_SPLITS = _schema(("split_idx", IntegerType()), ("seed", LongType()),
                        ("source_name", StringType()), ("created_at", TimestampType()))
SPLIT_READS = _schema(("split_idx", IntegerType()), ("seq", LongType()), ("number", IntegerType()),
                      ("attempt", IntegerType()), ("read_at", TimestampType()))
SPLIT_CHECKPOINTS = _schema(("checkpoint_id", LongType()), ("split_idx", IntegerType()),
                            ("position", LongType()), ("status", StringType()),
                            ("triggered_at", TimestampType()), ("completed_at", TimestampType()))
TICKS = _schema(("tick_id", LongType()), ("generator", StringType()),
                ("fired_at", TimestampType()), ("received_at", TimestampType()))
PRINTED_LINES = _schema(("line_id", LongType()), ("job", StringType()),
                        ("logged_at", TimestampType()), ("line", StringType()))
EVENTS = _schema(("event_id", LongType()), ("ts", TimestampNTZType()), ("user_id", LongType()),
                 ("event_type", StringType()), ("value", DoubleType()), ("props", StringType()))

SCHEMAS = {
    "bucket_events": BUCKET_EVENTS,
    "stat_snapshot": STAT_SNAPSHOT,
    "source_splits": SOURCE_SPLITS,
    "split_reads": SPLIT_READS,
    "split_checkpoints": SPLIT_CHECKPOINTS,
    "ticks": TICKS,
    "printed_lines": PRINTED_LINES,
    "events": EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the table's file or folder.

    The file stream source needs a folder or a glob; a glob also works when
    the table is a single parquet file.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema.

    The session gets this package's settings first, so times are UTC whatever
    zone it had.
    """
    return configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or file) of parquet as a stream with the declared schema.

    A micro-batch reads all files that are available, so that results which
    follow arrival positions do not depend on the files' times. With
    ``max_files_per_trigger`` it reads at most so many, oldest first; use that
    only where the files' times follow their positions.
    """
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_in_order(rows: DataFrame, path: str, order: str, rows_per_file: int) -> str:
    """Write ``rows`` as files of ``order`` ranges, one after another; returns a glob of them.

    Each holds about ``rows_per_file`` rows. Their times follow the order, so a
    stream that takes one file at a time reads the rows in order and never
    holds more of a key than a file does.
    """
    spark = rows.sparkSession
    rows.repartitionByRange(order).sortWithinPartitions(order).write.parquet(f"{path}/sorted")
    # Sorted, so that a range reads only the files and row groups it touches.
    rows = spark.read.schema(rows.schema).parquet(f"{path}/sorted")
    files = -(-rows.count() // rows_per_file)
    ends = []
    if files > 1:
        shares = [i / files for i in range(1, files)]
        ends = sorted(set(rows.select(F.percentile_approx(order, shares, max(10_000, 100 * files))).first()[0]))
    for i, (after, end) in enumerate(zip([None, *ends], [*ends, None])):
        part = rows
        if after is not None:
            part = part.where(F.col(order) > after)
        if end is not None:
            part = part.where(F.col(order) <= end)
        part.coalesce(1).write.parquet(f"{path}/in-order/{i}")
    return f"{path}/in-order/*"


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared ``events`` table with ``ts`` read as a UTC ``TIMESTAMP``.

    The file stores wall-clock times without zone; watermarks and session
    windows need zoned timestamps, so the column is converted here once. The
    conversion reads the wall clock in the session time zone, which
    ``eventide.configure`` pins to UTC.
    """
    df = read_table(spark, data_dir, "events")
    return df.withColumn("ts", F.col("ts").cast("timestamp"))
