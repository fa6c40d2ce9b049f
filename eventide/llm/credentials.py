"""Credentials in text, found with a trigram index and regular expressions.

Each rule's expression gives a Boolean query over trigrams. An inverted index
lists, for each trigram that some query names, the texts that contain it. The
queries intersect those lists, and only the texts left over are searched with
the expression itself. Rules without mandatory trigrams search every text.

The index is keyed by a hash of the text, so copies of one text are listed
once. Everything is Spark SQL expressions.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.trigrams import trigram_query

MASK = "[secret]"
SPANS = "array<struct<start:long,rank:int,end:long,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# A run that is long enough is the same match as a run of any length whose length is checked.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def trigram_index(docs: DataFrame, trigrams: Sequence[str], text: str = "text") -> DataFrame:
    """Postings ``trigram, text_hash`` of the given trigrams over all rows of ``docs``."""
    folded = docs.select(F.xxhash64(text).alias("text_hash"), F.lower(text).alias("folded"))
    present = F.array_compact(F.array(*[
        F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select("text_hash", F.explode(present).alias("trigram"))


def _holds(query, found: Column) -> Column:
    """Whether the trigrams in the array ``found`` satisfy ``query``."""
    def contains(trigrams):
        return reduce(Column.__and__, [F.array_contains(found, t) for t in sorted(trigrams)])
    return reduce(Column.__and__, [reduce(Column.__or__, map(contains, alternatives))
                                   for alternatives in query])


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's spans in one text: the lengths between and of its matches, summed up."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("group"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(None).cast(SPANS).alias("found"))

    def step(state, part):
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        found = F.coalesce(state["found"], F.array().cast(SPANS))
        keep = F.length(part["group"]) >= rule.least
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(keep, F.concat(found, F.array(span))).otherwise(found).alias("found"))

    return F.aggregate(parts, start, step, lambda state: state["found"])


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add ``secrets``: all spans of all rules, as ``start, rank, end, kind``, by start.

    Positions count code points from 0, ``end`` is exclusive, ``rank`` is the
    rule's place in ``rules``. Matches of one rule do not overlap; spans of
    different rules may. Null and empty texts have an empty list. A column
    named ``secrets`` is replaced.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    named = sorted({t for q in queries for some in q for texts in some for t in texts})
    indexed = [(i, q) for i, q in enumerate(queries) if q]
    rows = docs.drop("secrets").withColumn("__hash", F.xxhash64(text))
    if indexed:
        found = (trigram_index(docs, named, text).groupBy("text_hash")
                 .agg(F.collect_set("trigram").alias("found")))
        candidates = found.select(
            F.col("text_hash").alias("__hash"),
            *[_holds(q, F.col("found")).alias(f"__rule{i}") for i, q in indexed])
        candidates = candidates.where(reduce(Column.__or__, [F.col(f"__rule{i}") for i, _ in indexed]))
        rows = rows.join(candidates, "__hash", "left")
    lists = []
    for i, rule in enumerate(rules):
        search = F.col(f"__rule{i}") if queries[i] else F.lit(True)
        search = search & F.col(text).rlike(rule.pattern)
        lists.append(F.coalesce(F.when(search, _spans(F.col(text), rule, i)), F.array().cast(SPANS)))
    return (rows.withColumn("secrets", F.array_sort(F.concat(*lists)))
            .select(*[c for c in docs.columns if c != "secrets"], "secrets"))


def mask_secrets(found: DataFrame, text: str = "text", mask: str = MASK) -> DataFrame:
    """Replace every span in ``secrets`` by ``mask``; overlapping spans become one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def step(state, span):
        between = F.substring(F.col(text), (state["at"] + 1).cast("int"),
                              (span["start"] - state["at"]).cast("int"))
        new = F.when(span["start"] >= state["at"],
                     F.concat(state["done"], between, F.lit(mask))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("done"))

    def finish(state):
        return F.concat(state["done"], F.substring(F.col(text), (state["at"] + 1).cast("int"),
                                                   F.length(text)))

    masked = F.aggregate("secrets", start, step, finish)
    return found.withColumn(text, F.when(F.size("secrets") > 0, masked).otherwise(F.col(text)))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                        ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts of the base kinds and all spans."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    found = find_secrets(docs)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(rule.kind).eqNullSafe)).cast("long")
              .alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
