"""Stretches of words that repeat with a period, found and collapsed to one period.

A run is a stretch of words with smallest period ``q`` that cannot be extended.
Every run holds Lyndon words of length ``q`` (words smaller than all of their
proper suffixes) under one of two orders: that of the alphabet or its reverse.
:func:`lyndon_lengths` takes the longest Lyndon word at each position from the
first phase of Baier's suffix sorting, which groups suffixes by exactly that
prefix. Where equally long ones follow each other, comparing the words on both
sides gives the run's full length.

Most text has no runs. Only stretches whose three-word sequences all come again
nearby, as they must within a run, are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import joined_words, mix64, slices, whole_words

#: Shortest run in words, and the least number of periods it has.
MIN_LENGTH, MIN_PERIODS = 6, 4
RESULT = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    ``codes`` are ranks ``0..k`` that all occur. Suffixes are grouped by their
    first symbol, and the groups taken from the highest down. What a group
    shares is then final. It is appended to the nearest suffixes on the left
    that are still open, once for each member that points there, and those move
    to a new group just above their old one.
    """
    symbols = max(codes, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(symbols)]
    for at, code in enumerate(codes):
        members[code].append(at)
    group = list(codes)
    shared = [1] * symbols
    lower = list(range(-1, symbols - 1))
    higher = list(range(1, symbols + 1))
    left = list(range(-1, len(codes) - 1))
    lengths = [0] * len(codes)
    top = symbols - 1
    while top >= 0:
        own = [at for at in members[top] if group[at] == top]
        members[top] = []
        size = shared[top]
        for at in own:
            lengths[at] = size
        pointers: dict[int, int] = {}
        for at in own:
            to = left[at]
            while to >= 0 and lengths[to]:
                to = left[to]
            left[at] = to
            if to >= 0:
                pointers[to] = pointers.get(to, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for to, count in pointers.items():
            moving.setdefault((-count, group[to]), []).append(to)
        for (count, old), some in sorted(moving.items()):
            new, above = len(members), higher[old]
            members.append(some)
            shared.append(shared[old] - count * size)
            lower.append(old)
            higher.append(above)
            higher[old] = new
            lower[above] = new
            for to in some:
                group[to] = new
        top = lower[top]
    return lengths


def _equal_ahead(words: np.ndarray, at: int, other: int, step: int) -> int:
    """How many words from ``at`` and ``other`` on, going by ``step``, are equal."""
    found, width = 0, 32
    while True:
        room = len(words) - max(at, other) if step > 0 else min(at, other) + 1
        width = min(width, room)
        if width <= 0:
            return found
        a, b = ((words[i:i + width] if step > 0 else words[i - width + 1:i + 1][::-1]) for i in (at, other))
        differ = a != b
        if differ.any():
            return found + int(differ.argmax())
        found += width
        at, other, width = at + step * width, other + step * width, width * 2


def runs_within(words: np.ndarray, start: int, end: int) -> set[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs of ``words`` that lie within ``start:end``."""
    _, codes = np.unique(words[start:end], return_inverse=True)
    found = set()
    for order in (codes, codes.max() - codes):
        period = np.array(lyndon_lengths(order.tolist()))
        # However a run is cut, all but one of its periods are Lyndon words in a row.
        again, roots = np.arange(len(period)), np.ones(len(period), bool)
        for _ in range(MIN_PERIODS - 2):
            again = again + period
            there = np.minimum(again, len(period) - 1)
            roots &= (again < len(period)) & (period[there] == period) & (order[there] == order)
        covered: dict[int, int] = {}
        for root in np.flatnonzero(roots).tolist():
            q = int(period[root])
            if covered.get(q, -1) >= root:
                continue
            at = start + root
            right = at + q + _equal_ahead(words, at, at + q, 1)
            left = at - _equal_ahead(words, at - 1, at - 1 + q, -1)
            covered[q] = right - start - q
            if right - left >= max(MIN_LENGTH, MIN_PERIODS * q):
                found.add((left, right - left, q))
    return found


def _repeating_stretches(bounds: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(text, start, end)`` of all stretches of words that may hold runs."""
    count = len(words) - 2
    if count <= 0:
        return
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(text[:count] == text[2:])
    key = text[inside].astype(np.uint64)
    for i in range(3):
        key = mix64(key + words[inside + i].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    ahead = np.zeros(len(words), np.int64)
    ahead[inside[order[same]]] = inside[order[same + 1]] - inside[order[same]]

    edge = np.diff(np.concatenate([[False], ahead > 0, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return
    nearest = np.minimum.reduceat(np.where(ahead > 0, ahead, len(words)), starts)
    # Of a run's n words with period q, the first n - q - 2 start sequences that come again within q.
    likely = (ends - starts >= MIN_LENGTH - 3) & (ends - starts >= (MIN_PERIODS - 1) * nearest - 2)
    for a, b in zip(starts[likely].tolist(), ends[likely].tolist()):
        longest_period = (b - a + 2) // (MIN_PERIODS - 1)
        yield int(text[a]), a, min(b + longest_period + 2, int(bounds[text[a] + 1]))


def _collapsed(texts: pa.Array) -> pa.StructArray:
    bounds, words = whole_words(texts)
    codes = words.dictionary_encode().indices.to_numpy(False)
    runs: list[set[tuple[int, int, int]]] = [set() for _ in range(len(texts))]
    for text, start, end in _repeating_stretches(bounds, codes):
        first = int(bounds[text])
        runs[text] |= runs_within(codes[first:bounds[text + 1]], start - first, end - first)
    keep = np.ones(len(codes), bool)
    for first, found in zip(bounds.tolist(), runs):
        for start, length, period in found:
            keep[first + start + period:first + start + length] = False
    flat = np.array([(s, n, q) for found in runs for s, n, q in sorted(found, key=lambda r: (r[0], r[2]))],
                    np.int64).reshape(-1, 3)
    listed = pa.ListArray.from_arrays(
        np.cumsum([0] + [len(r) for r in runs]).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"]))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds).astype(np.int64)), listed, joined_words(bounds, words, keep)],
        ["n_words", "runs", "collapsed"])


def collapse_runs(text: Column | str) -> Column:
    """A struct (see ``RESULT``) with all runs of a text by start and period, and the text without them.

    Words are runs of anything but ASCII white space, numbered from 0. Of each
    run ``collapsed`` keeps the first period; a word goes if any run holds it
    after that. The words kept are joined by one space. Null, empty and blank
    texts have no words and no runs, and collapse to the empty text.
    """
    @F.arrow_udf(RESULT)
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([_collapsed(texts.slice(a, b - a)) for a, b in slices(texts)]
                                   or [_collapsed(texts)])
    return collapse(text)


def strongest(runs: Column) -> Column:
    """The run with the most periods, exactly compared; then the first, then the shortest period."""
    def better(a: Column, b: Column) -> Column:
        x, y = a["length"] * b["period"], b["length"] * a["period"]
        wins = (x > y) | (x == y) & (F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"]))
        return F.when(b.isNull() | wins, a).otherwise(b)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.aggregate(runs, none, lambda best, run: better(run, best))


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    made = docs.select(F.col(key), collapse_runs(text).alias("found")).select(
        key, "found.*", strongest(F.col("found.runs")).alias("top"))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"],
                                                   F.lit("\n")))
    return made.select(
        key, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.call_function("div", F.col("top.length") * 1000, F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
