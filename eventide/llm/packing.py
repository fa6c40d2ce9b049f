"""Documents packed into training sequences of a fixed length.

Bounded-space online best fit: pieces go one by one to the open sequence with
the least room that still holds them. Open sequences are kept by free space,
and a bitset of the occupied free-space values finds the best fit with one
shift. At most ``open_sequences`` are open; beyond that the fullest is closed.
Pieces arrive in blocks sorted from long to short, which leaves the short ones
to fill the gaps. Every task packs the documents it reads, without a shuffle:
it leaves at most a few sequences part-filled.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import column_encoder, ranges, tokenizer_file

SEQUENCE_IDS = 2048
OPEN_SEQUENCES = 1024
END_ID = 0
#: Ids held before they are packed; bounds a task's memory (4 bytes each).
BLOCK_IDS = 4_000_000
#: A task numbers its sequences from its partition number times this.
SEQUENCES_PER_TASK = 1 << 36


class BestFit:
    """Open sequences of ``capacity`` ids, chosen by free space."""

    def __init__(self, capacity: int, open_sequences: int, first: int = 0):
        self.capacity, self.limit, self.next = capacity, open_sequences, first
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._spaces = 0  # bit s is set while a sequence with s free ids is open
        self._open = 0

    def _put(self, sequence: int, space: int) -> None:
        if space:
            self._by_space[space].append(sequence)
            self._spaces |= 1 << space
            self._open += 1

    def _take(self, space: int) -> int:
        sequence = self._by_space[space].pop()
        if not self._by_space[space]:
            self._spaces ^= 1 << space
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """``(sequence, offset)`` for a piece of 1 to ``capacity`` ids."""
        fitting = self._spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            sequence, space = self.next, self.capacity
            self.next += 1
            if length < self.capacity and self._open >= self.limit:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
        self._put(sequence, space - length)
        return sequence, self.capacity - space


def cut(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(document, piece, start, length)`` of the pieces of documents of ``lengths`` ids.

    All pieces but a document's first hold ``capacity`` ids.
    """
    counts = -(-lengths // capacity)
    owner = np.repeat(np.arange(len(lengths)), counts)
    piece = ranges(np.zeros(len(lengths), np.int64), counts)
    first = lengths - (counts - 1) * capacity
    start = np.where(piece > 0, first[owner] + (piece - 1) * capacity, 0)
    return owner, piece, start, np.where(piece > 0, capacity, first[owner])


def pack_documents(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text",
                   end_id: int = END_ID, capacity: int = SEQUENCE_IDS,
                   open_sequences: int = OPEN_SEQUENCES, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per piece: ``key, piece, start, length, sequence_id, offset, ids``.

    Each document is its ids and ``end_id``; a null or empty text is the end id
    alone. ``ids`` holds 32-bit little-endian integers. Sorting a sequence's
    pieces by ``offset`` and joining their ids gives the sequence. Other
    columns are ignored; repeated rows are packed as often as they occur.
    """
    file = tokenizer_file(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(file)
        bins = BestFit(capacity, open_sequences,
                       TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        keys: list[pa.Array] = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def block() -> Iterator[pa.RecordBatch]:
            size, flat, names = np.concatenate(lengths), np.concatenate(ids), pa.concat_arrays(keys)
            owner, piece, start, length = cut(size, capacity)
            begin = (np.cumsum(size) - size)[owner] + start
            order = np.argsort(-length, kind="stable")
            placed = np.array([bins.place(n) for n in length[order].tolist()]).reshape(-1, 2)
            for at in range(0, len(order), 4000):
                some, where = order[at:at + 4000], placed[at:at + 4000]
                ends = np.concatenate([[0], np.cumsum(length[some])]).astype("<i4") * 4
                yield pa.RecordBatch.from_arrays([
                    names.take(pa.array(owner[some])), pa.array(piece[some].astype(np.int32)),
                    pa.array(start[some]), pa.array(length[some]), pa.array(where[:, 0]),
                    pa.array(where[:, 1]),
                    pa.Array.from_buffers(pa.binary(), len(some), [
                        None, pa.py_buffer(ends), pa.py_buffer(flat[ranges(begin[some], length[some])])])],
                    ["key", "piece", "start", "length", "sequence_id", "offset", "ids"])

        held = 0
        for batch in batches:
            offsets, found = encoder.encode(batch.column(1))
            sizes = np.diff(offsets) + 1
            closed = np.full(int(sizes.sum()), end_id, "<u4")
            closed[ranges(np.cumsum(sizes) - sizes, sizes - 1)] = found
            keys.append(batch.column(0))
            lengths.append(sizes)
            ids.append(closed)
            held += len(closed)
            if held >= block_ids:
                yield from block()
                keys, lengths, ids, held = [], [], [], 0
        if keys:
            yield from block()

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(pack, "key long, piece int, start long, length long, sequence_id long, "
                              "offset long, ids binary").withColumnRenamed("key", key))


def placements(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return packed.select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 ids: where each piece lies."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return placements(pack_documents(docs, tokenizer_file(tokenizer)))
