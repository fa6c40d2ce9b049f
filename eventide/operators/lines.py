"""Printed record text: rendering records as lines and parsing lines back.

The jobs print three record forms, optionally behind a task prefix such as
``2> ``::

    Statistics{bucket=bucket-7, count=2, min=5, max=9}
    3: key--6=-1155484576
    Output: KV{key--5, [1, 1]}

Parsing is regular expressions over built-in functions; a line that matches
no form, or whose numbers do not fit their types, is junk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATS_FORM = r"^Statistics\{bucket=([^,]*), count=(-?[0-9]+), min=(-?[0-9]+), max=(-?[0-9]+)\}$"
REPLAY_FORM = r"^(-?[0-9]+): (key--?[0-9]+)=(-?[0-9]+)$"
SESSION_FORM = r"^Output: KV\{([^,]*), \[(-?[0-9]+(?:, -?[0-9]+)*)\]\}$"
TASK_PREFIX = r"^([0-9]+)> "


def statistics_line(bucket="bucket", count="count", mn="min", mx="max") -> Column:
    """``Statistics{bucket=..., count=..., min=..., max=...}``."""
    return F.concat(F.lit("Statistics{bucket="), F.col(bucket).cast("string"),
                    F.lit(", count="), F.col(count).cast("string"),
                    F.lit(", min="), F.col(mn).cast("string"),
                    F.lit(", max="), F.col(mx).cast("string"), F.lit("}"))


def session_line(key="key", values="values") -> Column:
    """``Output: KV{<key>, [v, v, ...]}``."""
    return F.concat(F.lit("Output: KV{"), F.col(key), F.lit(", ["),
                    F.array_join(F.transform(F.col(values), lambda v: v.cast("string")), ", "),
                    F.lit("]}"))


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed fields of each printed line: ``kind`` and its record's fields.

    ``kind`` is 'stats', 'replay', 'session' or 'junk'; trailing blanks and
    carriage returns are ignored; ``task`` is the optional prefix number.
    """
    clean = F.regexp_replace(F.col(line), r"[ \t\r]+$", "")
    has_task = clean.rlike(TASK_PREFIX)
    body_col = F.when(has_task, F.regexp_replace(clean, TASK_PREFIX, "")).otherwise(clean)
    task = F.when(has_task, _group(clean, TASK_PREFIX, 1).try_cast("int"))
    df = lines.withColumn("__body", body_col).withColumn("__task", task)
    body = F.col("__body")

    def num(pattern, idx, dtype):
        return _group(body, pattern, idx).try_cast(dtype)

    s_count, s_min, s_max = (num(STATS_FORM, i, "long") for i in (2, 3, 4))
    r_split, r_number = num(REPLAY_FORM, 1, "int"), num(REPLAY_FORM, 3, "long")
    values = F.split(_group(body, SESSION_FORM, 2), ", ")
    values_ok = F.forall(values, lambda v: v.try_cast("long").isNotNull())
    is_stats = body.rlike(STATS_FORM) & s_count.isNotNull() & s_min.isNotNull() \
        & s_max.isNotNull()
    is_replay = body.rlike(REPLAY_FORM) & r_split.isNotNull() & r_number.isNotNull()
    is_session = body.rlike(SESSION_FORM) & values_ok
    kind = (F.when(is_stats, "stats").when(is_replay, "replay").when(is_session, "session")
            .otherwise("junk"))
    df = df.withColumn("kind", kind)
    k = F.col("kind")
    return df.select(
        *[c for c in lines.columns if c != line], F.col(line),
        "kind",
        F.when(k != "junk", F.col("__task")).alias("task"),
        F.when(k == "stats", _group(body, STATS_FORM, 1))
        .when(k == "replay", _group(body, REPLAY_FORM, 2))
        .when(k == "session", _group(body, SESSION_FORM, 1)).alias("key"),
        F.when(k == "stats", s_count).when(k == "session", F.size(values).cast("long"))
        .alias("count"),
        F.when(k == "stats", s_min).alias("min"),
        F.when(k == "stats", s_max).alias("max"),
        F.when(k == "replay", r_split).alias("split_idx"),
        F.when(k == "replay", r_number).alias("number"))


def latest_printed_stats(parsed: DataFrame) -> DataFrame:
    """Per key, the stats line with the latest ``logged_at`` (ties: larger ``line_id``)."""
    stats = parsed.where(F.col("kind") == "stats")
    best = F.max_by(F.struct("count", "min", "max", "logged_at", "line_id"),
                    F.struct("logged_at", "line_id"))
    return (stats.groupBy("key").agg(best.alias("b"))
            .select("key", "b.count", "b.min", "b.max", "b.logged_at", "b.line_id"))
