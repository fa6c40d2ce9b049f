"""Passages that earlier documents hold already, removed word for word.

A window is a number of consecutive words. Every window whose words also start
somewhere earlier (in a document with a smaller key, or further up in its own)
is a repeat, and the words that repeats cover are removed.

Suffix automata find the repeats. An automaton holds every part of the passages
read so far. For each further word it tells how long a stretch ending there has
been seen before; from the window's length on, that is a repeat. One automaton
for all documents would not fit any machine, so there is one for each *anchor*:

1. Of the word sequences within a window, the one with the smallest hash is its
   anchor. Equal windows have equal anchors, and neighbouring windows mostly
   share theirs: they form one passage.
2. Passages are sorted by anchor, as hashes only. Of equal passages, all but the
   first are repeats as a whole, and an anchor with one passage has no repeats.
3. Only where different passages share an anchor do their words travel. They
   stream in order through the anchor's automaton.

An anchor with very many different passages (a phrase that begins a passage
found everywhere) would make a large automaton. There each window travels by
itself, under its own hash. Copies within one block of documents are
recognized there and then spread evenly, so no copy count makes a hot task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from eventide.llm.bpe import ranges
from eventide.llm.components import save
from eventide.llm.words import joined_words, mix64, slices, whole_words, word_hashes

#: Words of a window.
WINDOW = 20
#: Most different passages that one automaton takes.
PASSAGES = 1000

_STEP = 0x9E3779B97F4A7C15
# Low bits of a packed sequence hash that hold its place; no text has as many words.
_PLACE_BITS = np.uint64(30)
KEPT = "n_words long, n_removed long, kept string"


class SuffixAutomaton:
    """All parts of a growing sequence of words."""

    def __init__(self):
        self.steps: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.last = 0

    def add(self, word) -> int:
        """Append ``word``; the length of the longest stretch ending in it that was there before."""
        steps, link, length = self.steps, self.link, self.length
        new = len(steps)
        steps.append({})
        length.append(length[self.last] + 1)
        at = self.last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at < 0:
            link.append(0)
        else:
            to = steps[at][word]
            if length[to] == length[at] + 1:
                link.append(to)
            else:
                copy = len(steps)
                link += [copy, link[to]]
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link[to] = copy
                while at >= 0 and steps[at].get(word) == to:
                    steps[at][word] = copy
                    at = link[at]
        self.last = new
        return length[link[new]]


def _span_hashes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of ``words[start:start + length]`` for each span, equal wherever the words are."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(len(words) + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_STEP)[:-1], dtype=np.uint64, out=sums[1:])
    moved = (sums[starts + lengths] - sums[starts]) * powers(pow(_STEP, -1, 1 << 64))[starts]
    return mix64(moved + lengths.astype(np.uint64))


def _first_ones(*keys: np.ndarray) -> np.ndarray:
    """Whether each row is the first with its keys."""
    whole = keys[0]
    for key in keys[1:]:
        whole = mix64(whole) + key
    first = np.zeros(len(whole), bool)
    first[np.unique(whole, return_index=True)[1]] = True
    return first


def _passages(bounds: np.ndarray, words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``(text, start, windows, anchor)`` of the passages of all texts, in order."""
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return none, none, none, none.astype(np.uint64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    size = max(1, window * 2 // 5)
    count = len(words) - size + 1
    sequence = np.zeros(count, np.uint64)
    for i in range(size):
        sequence = mix64(sequence + words[i:i + count])
    # The smallest of each window's sequences, the first of equal ones.
    least = (sequence >> _PLACE_BITS << _PLACE_BITS) | np.arange(count, dtype=np.uint64)
    span, inside = 1, window - size + 1
    while span < inside:
        step = min(span, inside - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    windows = np.flatnonzero(text[:len(words) - window + 1] == text[window - 1:])
    place = (least[windows] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    begins = np.flatnonzero(np.diff(place, prepend=-1))
    starts = windows[begins]
    return text[starts], starts, np.diff(begins, append=len(windows)), sequence[place[begins]]


def _in_order(batch: pa.RecordBatch) -> pa.Table:
    """Rows of ``key, tie, ...`` in order, those given twice only once."""
    rows = pa.Table.from_batches([batch])
    rows = rows.take(pc.sort_indices(rows, [("key", "ascending"), ("tie", "ascending")],
                                     null_placement="at_start")).combine_chunks()
    if len(rows) < 2:
        return rows
    key, tie = rows["key"].chunk(0), rows["tie"].chunk(0).to_numpy()
    equal = pc.fill_null(pc.equal(key[1:], key[:-1]), False)
    both_null = pc.and_(pc.is_null(key[1:]), pc.is_null(key[:-1]))
    again = pc.or_(equal, both_null).to_numpy(False) & (tie[1:] == tie[:-1])
    return rows.filter(pa.array(np.concatenate([[True], ~again]))).combine_chunks()


def _columns(rows: pa.Table, at: np.ndarray) -> list[pa.Array]:
    """Key and tie of the given rows."""
    return [rows[c].chunk(0).take(pa.array(at)) for c in ("key", "tie")]


def _find_passages(batches: Iterator[pa.RecordBatch], window: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Hashes of all passages; ``seen`` if this block of documents held the passage before."""
    for batch in batches:
        for a, b in slices(batch.column("text")):
            rows = _in_order(batch.slice(a, b - a))
            bounds, words = whole_words(rows["text"].chunk(0))
            hashes = word_hashes(words)
            text, start, count, anchor = _passages(bounds, hashes, window)
            content = _span_hashes(hashes, start, count + window - 1)
            seen = ~_first_ones(anchor, content)
            # Copies need no comparison, so they may go anywhere.
            anchor[seen] = mix64(anchor[seen] + start[seen].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [*_columns(rows, text), pa.array((start - bounds[text]).astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)),
                 pa.array(content.view(np.int64)), pa.array(seen)], names)


def _send_words(batches: Iterator[pa.RecordBatch], window: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The words of the passages listed with each text, under the number of the automaton they go to."""
    for batch in batches:
        for a, b in slices(batch.column("text")):
            rows = _in_order(batch.slice(a, b - a))
            bounds, words = whole_words(rows["text"].chunk(0))
            hashes = word_hashes(words)
            listed = rows["passages"].chunk(0)
            text = pc.list_parent_indices(listed).to_numpy(False)
            start, count, anchor, alone = (f.to_numpy(False) for f in listed.flatten().flatten())
            start = start + bounds[text]
            # Windows that travel alone are passages of one window each.
            each = np.where(alone, count, 1)
            row = np.repeat(np.arange(len(start)), each)
            start = ranges(start, each)
            length = np.where(alone, 1, count)[row] + window - 1
            to = np.where(alone[row], _span_hashes(hashes, start, length).view(np.int64), anchor[row])
            first = _first_ones(to.view(np.uint64), _span_hashes(hashes, start, length))
            to = np.where(first, to, mix64(to.view(np.uint64) + start.astype(np.uint64)).view(np.int64))
            sent = np.where(first, length, 0)
            passages = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sent)]).astype(np.int32)),
                words.take(pa.array(ranges(start, sent))))
            joined = pc.if_else(pa.array(first), pc.binary_join(passages, " "), pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*_columns(rows, text[row]), pa.array((start - bounds[text[row]]).astype(np.int32)),
                 pa.array(length.astype(np.int32)), pa.array(to), joined], names)


def _match(batches: Iterator[pa.RecordBatch], window: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """``first, last``: the words that repeats cover, of passages sorted by automaton and document."""
    current, before, known, automaton, passages = None, None, set(), None, 0
    for batch in batches:
        keys, ties, starts, lengths, to, texts = (c.to_pylist() for c in batch.columns)
        rows, firsts, lasts = [], [], []
        for i, (number, text) in enumerate(zip(to, texts)):
            if text is None:  # its block held it before
                rows.append(i)
                firsts.append(starts[i])
                lasts.append(starts[i] + lengths[i] - 1)
                continue
            if number != current:
                current, before, known, automaton, passages = number, None, set(), None, 0
            here = keys[i], ties[i], starts[i]
            if here == before:
                continue
            before = here
            if text in known:
                rows.append(i)
                firsts.append(starts[i])
                lasts.append(starts[i] + lengths[i] - 1)
                continue
            if known and automaton is None:
                automaton = SuffixAutomaton()
                for word in next(iter(known)).split(" "):
                    automaton.add(word)
            known.add(text)
            if automaton is None:
                continue
            passages += 1
            automaton.add(passages)  # no word, so nothing reaches across passages
            ends = [at for at, word in enumerate(text.split(" ")) if automaton.add(word) >= window]
            if ends:
                # The repeated windows of one passage follow each other or overlap in the anchor.
                for at in ends:
                    if rows and rows[-1] == i and lasts[-1] >= starts[i] + at - window:
                        lasts[-1] = starts[i] + at
                    else:
                        rows.append(i)
                        firsts.append(starts[i] + at - window + 1)
                        lasts.append(starts[i] + at)
        some = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(firsts, pa.int32()),
                                          pa.array(lasts, pa.int32())], names)


def _without(text: Column | str, spans: Column | str) -> Column:
    """A struct (see ``KEPT``) of a text without the words in ``spans`` (``first, last``)."""
    @F.arrow_udf(KEPT)
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, listed in batches:
            parts = []
            for a, b in list(slices(texts)) or [(0, 0)]:
                bounds, words = whole_words(texts.slice(a, b - a))
                some = listed.slice(a, b - a)
                begin = bounds[pc.list_parent_indices(some).to_numpy(False)]
                first, last = (f.to_numpy(False) for f in some.flatten().flatten())
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, begin + first, 1)
                np.add.at(edges, begin + last + 1, -1)
                keep = np.cumsum(edges)[:-1] == 0
                removed = np.concatenate([[0], np.cumsum(~keep)])[bounds]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(bounds)), pa.array(np.diff(removed)), joined_words(bounds, words, keep)],
                    ["n_words", "n_removed", "kept"]))
            yield pa.concat_arrays(parts)
    return cut(text, spans)


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", *, window: int = WINDOW,
                 passages: int = PASSAGES) -> DataFrame:
    """``docs`` with the struct ``repeats`` (see ``KEPT``): each text without words that came earlier.

    Words are runs of anything but ASCII white space; those kept are joined by
    one space. ``key`` gives the order of the documents. A null key comes
    first; among different texts with one key, a hash of the text decides. Rows
    equal in key and text are one document: they get the same result. Null
    texts have no words. Texts of fewer than ``window`` words stay whole.
    An existing column ``repeats`` is replaced.
    """
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("tie"), F.col(text).alias("text"))

    def stage(rows: DataFrame, work, columns: str) -> DataFrame:
        result = StructType([*texts.schema.fields[:2], *DataType.fromDDL(columns).fields])
        names = result.names
        return rows.mapInArrow(lambda batches: work(batches, window, names), result)

    found = stage(texts, _find_passages,
                  "start int, windows int, anchor long, content long, seen boolean").repartition("anchor")
    first = F.rank().over(Window.partitionBy("anchor", "content").orderBy("key", "tie", "start")) == 1
    different = F.count(F.when(F.col("first"), 1)).over(Window.partitionBy("anchor"))
    found = save(found.withColumn("first", first).withColumn("different", different)
                 .where("seen or not first or different > 1")
                 .select("key", "tie", "start", "windows", "anchor", (F.col("different") > passages).alias("alone"),
                         (~F.col("seen") & F.col("first")).alias("open")), "passages")

    listed = found.where("open").groupBy("key", "tie").agg(
        F.sort_array(F.collect_set(F.struct("start", "windows", "anchor", "alone"))).alias("passages"))
    same = texts["key"].eqNullSafe(listed["key"]) & (texts["tie"] == listed["tie"])
    sent = stage(texts.join(listed, same).select(texts["key"], texts["tie"], "text", "passages"), _send_words,
                 "start int, length int, automaton long, passage string")
    matched = stage(sent.repartition("automaton").sortWithinPartitions("automaton", "key", "tie", "start"),
                    _match, "first int, last int")
    whole = found.where("not open").select("key", "tie", F.col("start").alias("first"),
                                           (F.col("start") + F.col("windows") + (window - 2)).alias("last"))
    spans = whole.union(matched).groupBy(F.col("key").alias("__key"), F.col("tie").alias("__tie")).agg(
        F.collect_list(F.struct("first", "last")).alias("__spans"))
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.xxhash64(text) == F.col("__tie"))
    return docs.join(spans, same, "left").withColumn("repeats", _without(text, "__spans")).drop(
        "__key", "__tie", "__spans")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents``: their words, how many came earlier, and a digest of the others."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return drop_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"))
