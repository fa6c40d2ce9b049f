"""Unigram encoding and decoding with the pieces of a SentencePiece model.

A text is cut into the pieces with the highest sum of log scores (Viterbi).
Pieces are found with a double-array trie: two integer arrays in which a step
to the next byte is one addition and one comparison, for many words at once.
Spaces become ``WHITESPACE`` marks, one mark is put before the text, and
characters without a piece become their UTF-8 bytes, so decoding restores every
text exactly.

Pieces hold the mark only at their start. Words, each with the marks before it,
are therefore independent, and each distinct word is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import UnitEncoder, ranges
from eventide.llm.words import slices

MODEL_FILE = "piece_bpe_32k.model"
WHITESPACE = "▁"
#: How much less than the rarest piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
_WORDS = re.compile(" +[^ ]*")
# Longer words are encoded one by one: too few have such a length to advance together.
_LONG_WORD = 512
# Bytes of words that advance together, of text that is encoded and of ids that are decoded
# together. A task's workers keep to a small share of memory only if all three stay small.
_CELLS, _ENCODED, _DECODED = 1 << 17, 1 << 20, 1 << 19


class DoubleArray:
    """A trie over byte strings: from state ``s``, byte ``c`` leads to ``base[s] + c``
    if ``check`` there is ``s``. ``value`` is the number of the string that ends in a state."""

    def __init__(self, strings: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for number, text in enumerate(strings):
            at = 0
            for byte in text:
                if byte not in children[at]:
                    children[at][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                at = children[at][byte]
            if text:
                ends[at] = number
        # States with one child fill the gaps; the others are tried from a place that moves on.
        size = len(children) * 2 + 1024
        used = np.zeros(size, bool)
        used[:257] = True
        links: list[tuple[int, int, int, int]] = []
        todo, free, wide = [(0, 0)], 257, 257
        for node, state in todo:
            below = sorted(children[node])
            if not below:
                continue
            if len(used) - 600 < max(free, wide):
                used = np.concatenate([used, np.zeros(size, bool)])
            if len(below) == 1:
                free += int(np.argmin(used[free:]))
                base = free - below[0]
            else:
                base, tries = wide - below[0], 0
                while used[base + np.array(below)].any():
                    base, tries = base + 1, tries + 1
                    if len(used) - 600 < base:
                        used = np.concatenate([used, np.zeros(size, bool)])
                if tries > 20:
                    wide = base + below[0]
            for byte in below:
                child = children[node][byte]
                used[base + byte] = True
                links.append((state, base, base + byte, ends[child]))
                todo.append((child, base + byte))
        size = max((to for _, _, to, _ in links), default=0) + 256
        self.base = np.zeros(size, np.int32)
        self.check, self.value = (np.full(size, -1, np.int32) for _ in range(2))
        for state, base, to, value in links:
            self.base[state], self.check[to], self.value[to] = base, state, value


@dataclass
class Pieces:
    """A vocabulary: what each id stands for, and the trie of the pieces that text can match."""

    texts: list[bytes]
    scores: np.ndarray
    trie: DoubleArray
    byte_ids: np.ndarray
    unknown: float


def read_pieces(path: str) -> Pieces:
    """The pieces of a SentencePiece model file with byte fallback.

    A unigram model's log scores are used as they are. A BPE model stores merge
    ranks instead; by Zipf's law, the piece of rank ``r`` then scores ``-log(r)``,
    less the logarithm of the sum of all ``1 / r``.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    byte_ids = np.full(256, -1)
    normal = []
    for i, name in enumerate(names):
        if model.is_byte(i):
            byte_ids[int(name[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            normal.append(i)
    if (byte_ids < 0).any():
        raise ValueError(f"{path} has no byte fallback")
    scores = np.zeros(size)
    scores[normal] = [model.get_score(i) for i in normal]
    if (scores[normal] == np.round(scores[normal])).all():
        rank = np.arange(1, len(normal) + 1)
        scores[normal] = -np.log(rank) - np.log((1 / rank).sum())
    matched, texts = [b""] * size, [b""] * size
    for i in normal:
        matched[i] = texts[i] = names[i].replace(WHITESPACE, " ").encode()
    for byte, i in enumerate(byte_ids):
        texts[i] = bytes([byte])
    return Pieces(texts, scores, DoubleArray(matched), byte_ids, float(scores.min()) - UNKNOWN_PENALTY)


class PieceEncoder(UnitEncoder):
    runs = "^ |  | $"
    lead = " "

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def cut(self, text: str) -> list[str]:
        return [word[1:] for word in _WORDS.findall(" " + text)]

    def _ids_of(self, units: list[str]) -> list[list[int]]:
        words = [u.encode() for u in units]
        lengths = np.array([len(w) for w in words])
        out: list[list[int]] = [[]] * len(words)
        for i in np.flatnonzero(lengths > _LONG_WORD).tolist():
            out[i] = self._best_of_long(words[i])
        order = np.argsort(lengths, kind="stable")[:int((lengths <= _LONG_WORD).sum())]
        for some in np.split(order, np.flatnonzero(np.diff(lengths[order] // 16)) + 1):
            step = _CELLS // (int(lengths[some].max(initial=0)) + 1)
            for at in range(0, len(some), step):
                part = some[at:at + step].tolist()
                for i, ids in zip(part, self._best([words[i] for i in part])):
                    out[i] = ids
        return out

    def _best(self, words: list[bytes]) -> Iterator[list[int]]:
        """The best pieces of each word; all words advance together, byte by byte."""
        trie, scores = self.pieces.trie, self.pieces.scores
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max(initial=0))
        letters = np.zeros((len(words), width), np.int64)
        letters[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        best = np.full((len(words), width + 1), -np.inf)
        best[:, 0] = 0
        start, piece = (np.zeros((len(words), width + 1), np.int64) for _ in range(2))

        def offer(rows: np.ndarray, begin: int, end, values: np.ndarray, ids) -> None:
            better = values > best[rows, end]
            rows = rows[better]
            end = end[better] if isinstance(end, np.ndarray) else end
            best[rows, end], start[rows, end] = values[better], begin
            piece[rows, end] = ids[better] if isinstance(ids, np.ndarray) else ids

        for begin in range(width):
            rows = np.flatnonzero((lengths > begin) & (best[:, begin] > -np.inf))
            lead = letters[rows, begin]
            size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            fallback = rows, begin + size, best[rows, begin] + self.pieces.unknown
            state, at = np.zeros(len(rows), np.int64), begin
            while len(rows) and at < width:
                to = trie.base[state] + letters[rows, at]
                known = (trie.check[to] == state) & (lengths[rows] > at)
                rows, state = rows[known], to[known]
                at += 1
                ends = trie.value[state]
                full = ends >= 0
                offer(rows[full], begin, at, best[rows[full], begin] + scores[ends[full]], ends[full])
            offer(fallback[0], begin, fallback[1], fallback[2], -1)
        yield from map(self._followed_back, words, start.tolist(), piece.tolist())

    def _followed_back(self, word: bytes, starts: list[int], ids: list[int]) -> list[int]:
        """The pieces from the start of a word on, given the last piece before each of its bytes."""
        found: list[int] = []
        end = len(word)
        while end:
            begin = starts[end]
            if ids[end] < 0:
                found += self.pieces.byte_ids[list(word[begin:end][::-1])].tolist()
            else:
                found.append(ids[end])
            end = begin
        return found[::-1]

    @cached_property
    def _steps(self) -> tuple[list[int], ...]:
        trie = self.pieces.trie
        return trie.base.tolist(), trie.check.tolist(), trie.value.tolist(), self.pieces.scores.tolist()

    def _best_of_long(self, word: bytes) -> list[int]:
        """The best pieces of one word, in time that grows with its length alone."""
        base, check, value, scores = self._steps
        best = [-np.inf] * (len(word) + 1)
        start, piece = [0] * len(best), [-1] * len(best)
        best[0] = 0.0
        for begin, lead in enumerate(word):
            score = best[begin]
            if score == -np.inf:
                continue
            state = 0
            for at in range(begin, len(word)):
                to = base[state] + word[at]
                if check[to] != state:
                    break
                state = to
                number = value[state]
                if number >= 0 and score + scores[number] > best[at + 1]:
                    best[at + 1], start[at + 1], piece[at + 1] = score + scores[number], begin, number
            end = begin + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            if score + self.pieces.unknown > best[end]:
                best[end], start[end], piece[end] = score + self.pieces.unknown, begin, -1
        return self._followed_back(word, start, piece)


def decode(ids: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> list[str]:
    """The texts of runs of ids. Bytes that are no UTF-8 text become replacement characters."""
    sizes = np.array([len(t) for t in pieces.texts])
    letters = np.frombuffer(b"".join(pieces.texts), np.uint8)
    length = sizes[ids]
    data = letters[ranges((np.cumsum(sizes) - sizes)[ids], length)].tobytes()
    ends = np.concatenate([[0], np.cumsum(length)])[bounds].tolist()
    return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]


def encoded(texts: pa.Array, encoder: PieceEncoder) -> pa.Array:
    """The ids of each text as one binary value, worked out for a slice of the texts at a time."""
    parts = [_encoded(texts.slice(a, b - a), encoder) for a, b in slices(texts, _ENCODED)]
    return pa.concat_arrays(parts or [pa.array([], pa.binary())])


def _encoded(texts: pa.Array, encoder: PieceEncoder) -> pa.Array:
    bounds, ids = encoder.encode(texts)
    # The mark before an empty text is no piece of it.
    some = np.diff(bounds) * (pc.fill_null(pc.binary_length(texts), 0).to_numpy(False) > 0)
    ids = ids[ranges(bounds[:-1], some)]
    ends = np.concatenate([[0], np.cumsum(some)])
    return pa.Array.from_buffers(pa.binary(), len(texts), [
        None, pa.py_buffer((ends * 4).astype("<i4")), pa.py_buffer(ids.astype("<u4"))])


class PieceCodec:
    """Column functions that encode and decode with one model; it is broadcast once."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.environ["TOKENIZER_DIR"]
        path = path if path.endswith(".model") else os.path.join(path, MODEL_FILE)
        self._pieces = spark.sparkContext.broadcast(read_pieces(path))

    def encode(self, text: Column | str) -> Column:
        """Ids as 32-bit little-endian integers in one binary value; null and '' have none."""
        pieces = self._pieces

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = PieceEncoder(pieces.value)
            for texts in batches:
                yield encoded(texts, encoder)
        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of such a binary value; null and empty values give ''."""
        pieces = self._pieces

        @F.arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for values in batches:
                texts = []
                for a, b in slices(values, _DECODED):
                    parts = [v.as_buffer().to_pybytes() if v.is_valid else b"" for v in values.slice(a, b - a)]
                    bounds = np.cumsum([0] + [len(p) // 4 for p in parts])
                    texts.append(pa.array(decode(np.frombuffer(b"".join(parts), "<u4"), bounds, pieces.value),
                                          pa.string()))
                yield pa.concat_arrays(texts or [pa.array([], pa.string())])
        return decode_ids(ids)


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """All ``documents`` encoded and decoded again.

    ``doc_id, n_pieces, ids_crc32, decoded_sha256, restored``; ``restored``
    tells whether the decoded text equals the document's (null: '').
    """
    codec = PieceCodec(spark, model)
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    coded = docs.withColumn("ids", codec.encode("text")).withColumn("decoded", codec.decode("ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
                        F.crc32("ids").alias("ids_crc32"),
                        F.sha2("decoded", 256).alias("decoded_sha256"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
