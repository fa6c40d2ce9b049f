"""Printed output: rendering statistics as lines, writing lines, parsing them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lines import latest_printed_stats, parse_lines, statistics_line
from eventide.operators.replay import keyed_records
from eventide.session import scratch_path
from eventide.sources.tables import read_stream, read_table, table_glob
from eventide.streaming.published_lines import start_published_lines
from eventide.streaming.sinks import run_until_done


def statistics_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved snapshot row rendered as its printed statistics line."""
    snap = read_table(spark, data_dir, "stat_snapshot")
    return snap.select("bucket", statistics_line().alias("line"))


STATISTICS_LINES_SQL = """
SELECT bucket, 'Statistics{bucket=' || bucket || ', count=' || CAST(count AS VARCHAR) ||
       ', min=' || CAST(min AS VARCHAR) || ', max=' || CAST(max AS VARCHAR) || '}' AS line
FROM stat_snapshot
"""


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row to a folder of text files (the scalable print)."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def line_sink_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the rendered snapshot lines to a text folder and read them back."""
    out = out or scratch_path(spark, "lines")
    write_lines(statistics_lines_table(spark, data_dir), out)
    return spark.read.text(out)


LINE_SINK_SQL = """
SELECT 'Statistics{bucket=' || bucket || ', count=' || CAST(count AS VARCHAR) ||
       ', min=' || CAST(min AS VARCHAR) || ', max=' || CAST(max AS VARCHAR) || '}' AS value
FROM stat_snapshot
"""


def published_reads_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every recorded read printed as it arrives, repeated reads again; returns the lines.

    The lines of a micro-batch appear in the folder together, once it is complete.
    """
    run = scratch_path(spark, "published")
    out = out or f"{run}/lines"
    reads = keyed_records(read_stream(spark, table_glob(data_dir, "split_reads"), "split_reads"))
    run_until_done(start_published_lines(reads.where("line is not null"), out, f"{run}/checkpoint",
                                         trigger={"availableNow": True}))
    return spark.read.text(out).select("value")


PUBLISHED_READS_SQL = """
SELECT CAST(split_idx AS VARCHAR) || ': key-' || CAST(number % 10 AS VARCHAR) || '=' ||
       CAST(number AS VARCHAR) AS value
FROM split_reads WHERE split_idx IS NOT NULL AND number IS NOT NULL
"""


def parsed_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every printed line parsed into its record kind and typed fields."""
    parsed = parse_lines(read_table(spark, data_dir, "printed_lines"))
    return parsed.select("line_id", "kind", "task", "key", "count", "min", "max",
                         "split_idx", "number")


def parse_lines_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse the printed lines and write junk lines, with their id, to a quarantine."""
    out = out or scratch_path(spark, "junk-lines")
    parsed = parse_lines(read_table(spark, data_dir, "printed_lines"))
    parsed.where(F.col("kind") == "junk").select("line_id", "line") \
        .write.mode("overwrite").parquet(out)
    return parsed.select("line_id", "kind", "task", "key", "count", "min", "max",
                         "split_idx", "number")


# Reference SQL for the parser, as one chain of steps shared by the two jobs
# below: strip trailing blanks, split off the task prefix, match each record
# form, and keep a form's fields only where all its numbers fit their types.
_PARSED_LINES_STEPS = r"""
WITH c AS (SELECT line_id, logged_at, regexp_replace(line, '[ \t\r]+$', '') AS clean
           FROM printed_lines),
b AS (SELECT line_id, logged_at,
             CASE WHEN regexp_matches(clean, '^[0-9]+> ')
                  THEN regexp_replace(clean, '^[0-9]+> ', '') ELSE clean END AS body,
             CASE WHEN regexp_matches(clean, '^[0-9]+> ')
                  THEN TRY_CAST(regexp_extract(clean, '^([0-9]+)> ', 1) AS INTEGER) END AS task
      FROM c),
f AS (SELECT line_id, logged_at, task,
             regexp_extract(body, '^Statistics\{bucket=([^,]*), count=(-?[0-9]+), min=(-?[0-9]+), max=(-?[0-9]+)\}$',
                            ['b', 'c', 'mn', 'mx']) AS s,
             regexp_matches(body, '^Statistics\{bucket=([^,]*), count=(-?[0-9]+), min=(-?[0-9]+), max=(-?[0-9]+)\}$') AS is_s,
             regexp_extract(body, '^(-?[0-9]+): (key--?[0-9]+)=(-?[0-9]+)$', ['i', 'k', 'n']) AS r,
             regexp_matches(body, '^(-?[0-9]+): (key--?[0-9]+)=(-?[0-9]+)$') AS is_r,
             regexp_extract(body, '^Output: KV\{([^,]*), \[(-?[0-9]+(?:, -?[0-9]+)*)\]\}$', ['k', 'v']) AS o,
             regexp_matches(body, '^Output: KV\{([^,]*), \[(-?[0-9]+(?:, -?[0-9]+)*)\]\}$') AS is_o
      FROM b),
k AS (SELECT *,
             CASE WHEN is_s AND TRY_CAST(s.c AS BIGINT) IS NOT NULL
                       AND TRY_CAST(s.mn AS BIGINT) IS NOT NULL
                       AND TRY_CAST(s.mx AS BIGINT) IS NOT NULL THEN 'stats'
                  WHEN is_r AND TRY_CAST(r.i AS INTEGER) IS NOT NULL
                       AND TRY_CAST(r.n AS BIGINT) IS NOT NULL THEN 'replay'
                  WHEN is_o AND len(list_filter(string_split(o.v, ', '),
                                                lambda x: TRY_CAST(x AS BIGINT) IS NULL)) = 0
                  THEN 'session'
                  ELSE 'junk' END AS kind
      FROM f),
p AS (SELECT line_id, logged_at, kind,
             CASE WHEN kind <> 'junk' THEN task END AS task,
             CASE kind WHEN 'stats' THEN s.b WHEN 'replay' THEN r.k WHEN 'session' THEN o.k END AS key,
             CASE kind WHEN 'stats' THEN TRY_CAST(s.c AS BIGINT)
                       WHEN 'session' THEN TRY_CAST(len(string_split(o.v, ', ')) AS BIGINT) END AS count,
             CASE WHEN kind = 'stats' THEN TRY_CAST(s.mn AS BIGINT) END AS min,
             CASE WHEN kind = 'stats' THEN TRY_CAST(s.mx AS BIGINT) END AS max,
             CASE WHEN kind = 'replay' THEN TRY_CAST(r.i AS INTEGER) END AS split_idx,
             CASE WHEN kind = 'replay' THEN TRY_CAST(r.n AS BIGINT) END AS number
      FROM k)
"""

PARSED_LINES_SQL = _PARSED_LINES_STEPS + \
    "SELECT line_id, kind, task, key, count, min, max, split_idx, number FROM p"


def latest_printed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's last printed statistics line."""
    return latest_printed_stats(parse_lines(read_table(spark, data_dir, "printed_lines")))


LATEST_PRINTED_SQL = _PARSED_LINES_STEPS + """,
r AS (SELECT *, row_number() OVER (PARTITION BY key
                                   ORDER BY logged_at DESC NULLS LAST, line_id DESC) AS rn
      FROM p WHERE kind = 'stats')
SELECT key, count, min, max, logged_at, line_id FROM r WHERE rn = 1
"""
