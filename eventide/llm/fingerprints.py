"""Similarity-preserving fingerprints of documents and a search by Hamming distance.

A fingerprint has 128 bits. Each pair of neighbouring words is hashed, and each
hash votes on every bit, up or down, as often as the pair occurs. Texts that
share most of their word pairs differ in few bits.

Two fingerprints within ``radius`` bits of each other are found by keys. The bits
are cut into ``radius // 3 + 1`` spans, so that such a pair has a span with at
most two differing bits. Each span has four parts, of which at least two are then
equal: one table for every two parts of a span, keyed by their bits, finds all pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import components, save
from eventide.llm.words import hashed_words, mix64, slices

BITS = 128
# Nine in ten pairs of different texts whose sets of 5-word shingles have a Jaccard
# similarity of 0.75 or more are within 17 bits (median 13); unrelated texts are
# hardly ever within 35.
RADIUS = 17
# Up to so many fingerprints under one key are compared all at once.
AT_ONCE = 1024


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 16 bytes per text. Texts without words, and nulls, have all bits 0."""
    out = []
    for start, end in slices(texts, 1 << 20):
        bounds, words, _ = hashed_words(texts.slice(start, end - start))
        owner = np.repeat(np.arange(end - start), np.diff(bounds))
        # A pair belongs to its second word; the first word stands for itself.
        before = np.where(np.append(False, owner[1:] == owner[:-1])[:len(words)],
                          np.roll(words, 1), np.uint64(0))
        terms = mix64(mix64(before + np.uint64(1)) + words)
        bits = np.unpackbits(np.stack([terms, mix64(terms + np.uint64(1))], 1).view(np.uint8), axis=1)
        counts = np.diff(bounds)
        ones = np.zeros((end - start, BITS), np.int32)
        real = counts > 0
        if real.any():
            ones[real] = np.add.reduceat(bits, bounds[:-1][real], axis=0, dtype=np.int32)
        out.append(np.packbits(2 * ones > counts[:, None], axis=1))
    return np.concatenate(out) if out else np.zeros((0, BITS // 8), np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine that the differing bits stand for, at least 0: 1 for equal, about 0 for unrelated."""
    apart = np.bitwise_count(a ^ b).sum(1)
    return np.maximum(0.0, np.cos(np.pi * apart / BITS))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def compare_with_next(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """The columns of ``RESULT``: consecutive texts against the one after them and an edit.

    The edit replaces the last third of the text by the start of the next one.
    """
    edited = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(texts, following)]
    # Each text is the next one of the text before it.
    both = fingerprints(pa.array([*texts, *following[-1:]], pa.string()))
    own, after = both[:-1], both[1:]
    changed = fingerprints(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array([f.tobytes().hex() for f in own], pa.string()),
        pa.array([f.tobytes().hex() for f in changed], pa.string()),
        pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
        [c.split()[0] for c in RESULT.split(", ")])


def edit_trial(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare every document with the next in descending order of key (see ``RESULT``).

    The last one's next is the first. Null texts are empty. The rows are sorted
    across tasks once; each task then reads its documents in order, and only
    the first and the last of a task meet those of its neighbours afterwards.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        held: tuple | None = None
        first = True

        def rest(inner: pa.RecordBatch, side: str | None, ids=None, text=None) -> pa.RecordBatch:
            n = len(inner) if side is None else 1
            columns = inner.columns if side is None else [pa.array([ids], pa.int64()),
                                                          *[pa.nulls(1, c.type) for c in inner.columns[1:]]]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array([number] * n, pa.int64()), pa.array([side] * n, pa.string()),
                 pa.array([text] * n, pa.string())], [*inner.schema.names, "task", "side", "text"])

        none = compare_with_next([], [], [])
        for batch in batches:
            for start, end in slices(batch.column(1), 4 << 20):
                ids = batch.column(0).slice(start, end - start).to_pylist()
                texts = [t or "" for t in batch.column(1).slice(start, end - start).to_pylist()]
                if first:
                    yield rest(none, "first", ids[0], texts[0])
                    first = False
                if held:
                    ids, texts = [held[0], *ids], [held[1], *texts]
                yield rest(compare_with_next(ids[:-1], texts[:-1], texts[1:]), None)
                held = ids[-1], texts[-1]
        if held:
            yield rest(none, "last", *held)

    rows = save(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
                .repartitionByRange(F.desc("key")).sortWithinPartitions(F.desc("key"))
                .mapInArrow(walk, RESULT + ", task long, side string, text string"), "edit-trial")
    # One narrow row per task gives the order of the tasks that had documents.
    order = Window.orderBy("task")
    tasks = rows.where("side = 'first'").select("task").withColumn("at", F.row_number().over(order))
    tasks = tasks.crossJoin(F.broadcast(tasks.agg(F.max("at").alias("count"))))
    firsts = rows.where("side = 'first'").join(tasks, "task").select("at", F.col("text").alias("next"))
    lasts = rows.where("side = 'last'").join(tasks, "task").select(
        "doc_id", "text", (F.col("at") % F.col("count") + 1).alias("at"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in zip(*(c.to_pylist() for c in batch.columns)):
                yield compare_with_next(*([value] for value in one))

    edges = lasts.join(firsts, "at").select("doc_id", "text", "next").mapInArrow(close, RESULT)
    return rows.where("side is null").drop("task", "side", "text").union(edges).withColumnRenamed("doc_id", key)


def table_keys(prints: np.ndarray, radius: int) -> np.ndarray:
    """One column of keys per table; rows of 16 bytes within ``radius`` bits agree in one at least."""
    spans = radius // 3 + 1
    bounds = np.arange(4 * spans + 1) * BITS // (4 * spans)
    bits = np.unpackbits(prints, axis=1)
    parts = [bits[:, start:end] @ (np.uint64(1) << np.arange(end - start, dtype=np.uint64))
             for start, end in zip(bounds[:-1], bounds[1:])]
    pairs = [(4 * span + i, 4 * span + j) for span in range(spans) for i, j in combinations(range(4), 2)]
    return np.stack([mix64(mix64(parts[i] + np.uint64(number << 32)) + parts[j])
                     for number, (i, j) in enumerate(pairs)], 1)


def near_links(ids: np.ndarray, words: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what steps of at most ``radius`` bits connect, one per id at most.

    ``words`` has two unsigned 64-bit halves per id. Ids that are reached are not compared
    with each other again, so many near copies cost little more than their number.
    """
    if len(ids) <= AT_ONCE:
        apart = sum(np.bitwise_count(half[:, None] ^ half) for half in words.T)
        paired = (apart <= radius).sum(1) > 1
        ids, words = ids[paired], words[paired]
    one, two = [ids[:0]], [ids[:0]]
    reached: list[int] = []
    left = np.arange(len(ids))
    while len(left):
        if reached:
            at = reached.pop()
        else:
            at, left = left[0], left[1:]
        near = np.bitwise_count(words[left] ^ words[at]).sum(1) <= radius
        if near.any():
            found = left[near]
            one.append(np.full(len(found), ids[at]))
            two.append(ids[found])
            reached.extend(found)
            left = left[~near]
    return np.concatenate(one), np.concatenate(two)


def near_groups(rows: DataFrame, radius: int = RADIUS, key: str = "doc_id") -> DataFrame:
    """``fingerprint, near_id``: the smallest key that steps of at most ``radius`` bits reach.

    Equal fingerprints count as one.
    """
    distinct = save(rows.groupBy("fingerprint").agg(F.min(key).cast("long").alias("id")), "fingerprints")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            prints = np.frombuffer(bytes.fromhex("".join(batch.column(1).to_pylist())),
                                   np.uint8).reshape(-1, BITS // 8)
            keys = table_keys(prints, radius)
            columns = [batch.column(0).to_numpy(), *prints.view(np.int64).T]
            for table in keys.T:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ascontiguousarray(c)) for c in (table.view(np.int64), *columns)],
                    ["key", "id", "high", "low"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            group = np.concatenate(parts)
            if len(group) > 1:
                one, two = near_links(group[:, 1], group[:, 2:].astype(np.uint64), radius)
                if len(one):
                    yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two)], ["a", "b"])

        held: list[np.ndarray] = []
        for batch in batches:
            if not len(batch):
                continue
            values = np.stack([c.to_numpy() for c in batch.columns], 1)
            for part in np.split(values, np.flatnonzero(np.diff(values[:, 0])) + 1):
                if held and held[0][0, 0] != part[0, 0]:
                    yield from links(held)
                    held = []
                held.append(part)
        if held:
            yield from links(held)

    tables = distinct.select("id", "fingerprint").mapInArrow(spread, "key long, id long, high long, low long")
    links = tables.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")
    return distinct.join(components(links), "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("near_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``, how they react to edits, and near groups."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    trial = edit_trial(docs)
    return trial.join(near_groups(trial), "fingerprint").select(
        *[c.split()[0] for c in RESULT.split(", ")], "near_id")
