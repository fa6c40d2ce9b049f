"""Token ids of documents in binary shard files with a keyed index.

A shard file holds the documents of one range of keys, in ascending key order:

====================  ===========================================================
part                  content (little-endian)
====================  ===========================================================
header                ``HEADER`` fields as 64-bit integers
keys                  document keys, 64-bit, in order (the first ``n_null`` are null)
offsets               first id of each document in the payload, and the end, 64-bit
levels                sizes in 64-bit words of the hash levels, then their bitmaps
order                 document number of each hash slot, 32-bit
fingerprints          32-bit fingerprint of the key in each hash slot
payload               the ids, 16-bit where the vocabulary fits, else 32-bit
====================  ===========================================================

The levels are a minimal perfect hash: a key's slot is the rank of the first
level bit that it alone owns. A lookup costs one or two bit tests whatever the
number of documents, and the fingerprint tells whether the key is there at all.

Files go through Spark's writer and its commit protocol, so a lost executor
leaves no partial shard, and any store that Spark can write serves. Their
folders carry the shard's number and size, so both are known without reading.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bpe import column_encoder, ranges, tokenizer_file
from eventide.session import scratch_path

MAGIC = 0x3144524148534449  # the letters IDSHARD1
HEADER = ("magic", "width", "n_docs", "n_null", "n_keys", "n_levels", "n_ids")
SHARD_IDS = 16_000_000
MAX_LEVELS = 64
END_ID = 2
#: A task numbers its shards from its partition number times this.
SHARDS_PER_TASK = 1_000_000


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys (the finalizer of splitmix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, MAX_LEVELS) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Maps ``n`` distinct integer keys to the slots ``0 .. n - 1``."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.bitwise_count(words).astype(np.int64) for words in levels]
        before = np.cumsum([0] + [int(c.sum()) for c in counts])
        self._ranks = [b + np.cumsum(c) - c for b, c in zip(before, counts)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Each level keeps the keys that own a bit and hands the others down."""
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("keys are not distinct")
            words = len(keys) // 32 + 1  # about two bits a key
            at = (mix(keys, len(levels)) % np.uint64(words * 64)).astype(np.int64)
            alone = np.bincount(at, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that surely are not in the set."""
        out = np.full(len(keys), -1, np.int64)
        todo = np.arange(len(keys))
        for level, (words, ranks) in enumerate(zip(self.levels, self._ranks)):
            at = mix(keys[todo], level) % np.uint64(len(words) * 64)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (words[word] >> bit) & np.uint64(1) == 1
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found = ranks[word] + np.bitwise_count(below)
            out[todo[hit]] = found[hit]
            todo = todo[~hit]
        return out


def pack_shard(keys: list[int | None], lengths: np.ndarray, ids: np.ndarray, width: int) -> bytes:
    """The bytes of one shard; a repeated key is indexed at its first document."""
    n_null = sum(k is None for k in keys)
    numbers = np.array([0 if k is None else k for k in keys], "<i8")
    distinct, first = np.unique(numbers[n_null:], return_index=True)
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    order, prints = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    order[slots], prints[slots] = first + n_null, _fingerprints(distinct)
    header = np.array([MAGIC, width, len(keys), n_null, len(distinct), len(index.levels),
                       len(ids)], "<i8")
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
    sizes = np.array([len(x) for x in index.levels], "<i8")
    return b"".join(x.tobytes() for x in (header, numbers, offsets, sizes, *index.levels, order,
                                          prints, ids.astype(f"<u{width}")))


class Shard:
    """A shard file's bytes as arrays; nothing is copied."""

    def __init__(self, data: bytes):
        self._data, self._at = data, 0
        h = dict(zip(HEADER, map(int, self._take("<i8", len(HEADER)))))
        if h["magic"] != MAGIC:
            raise ValueError("not a shard file")
        self.n_docs, self.n_null = h["n_docs"], h["n_null"]
        self.keys = self._take("<i8", self.n_docs)
        self.offsets = self._take("<i8", self.n_docs + 1)
        sizes = self._take("<i8", h["n_levels"])
        self._index = PerfectHash([self._take("<u8", int(n)) for n in sizes])
        self._order = self._take("<u4", h["n_keys"])
        self._prints = self._take("<u4", h["n_keys"])
        self.ids = self._take(f"<u{h['width']}", h["n_ids"])

    def _take(self, kind: str, count: int) -> np.ndarray:
        out = np.frombuffer(self._data, kind, count, self._at)
        self._at += out.nbytes
        return out

    def document(self, number: int) -> np.ndarray:
        return self.ids[self.offsets[number]:self.offsets[number + 1]]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of the document stored under each key, or -1, in constant time a key."""
        slots = self._index.slots(keys)
        found = np.flatnonzero(slots >= 0)
        found = found[self._prints[slots[found]] == _fingerprints(keys[found])]
        numbers = np.full(len(keys), -1)
        numbers[found] = self._order[slots[found]]
        numbers[found[self.keys[numbers[found]] != keys[found]]] = -1
        return numbers

    def get(self, key: int) -> np.ndarray | None:
        """The ids stored under ``key``, or None."""
        number = int(self.find(np.array([key], np.int64))[0])
        return None if number < 0 else self.document(number)


def write_shards(docs: DataFrame, path: str, tokenizer: str, *, key: str = "doc_id",
                 text: str = "text", end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> None:
    """Encode ``text``, end each document with ``end_id``, write shards below ``path``.

    ``key`` is an integral column; null keys come first and are found only by
    reading in order. A null text is empty and stores the end id alone.
    """
    file = tokenizer_file(tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(file)
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        number = TaskContext.get().partitionId() * SHARDS_PER_TASK
        keys: list[int | None] = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        held = 0

        def shard() -> pa.RecordBatch:
            data = pack_shard(keys, np.concatenate(lengths), np.concatenate(ids), width)
            return pa.RecordBatch.from_pydict(
                {"data": pa.array([data], pa.binary()), "shard": pa.array([number], pa.int64()),
                 "n_ids": pa.array([held], pa.int64()), "last_key": pa.array([keys[-1]], pa.int64())})

        for batch in batches:
            offsets, found = encoder.encode(batch.column(1))
            sizes = np.diff(offsets) + 1
            closed = np.full(int(sizes.sum()), end_id, f"<u{width}")
            closed[ranges(np.cumsum(sizes) - sizes, sizes - 1)] = found
            keys += batch.column(0).to_pylist()
            lengths.append(sizes)
            ids.append(closed)
            held += len(closed)
            if held >= shard_ids:
                yield shard()
                number, held = number + 1, 0
                keys, lengths, ids = [], [], []
        if keys:
            yield shard()

    rows = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .repartitionByRange("key").sortWithinPartitions("key")
            .mapInArrow(shards, "data binary, shard long, n_ids long, last_key long"))
    # The text writer puts a string's bytes into the file as they are, and a line end after.
    (rows.select(F.col("data").cast("string").alias("value"), "shard", "n_ids", "last_key")
     .write.partitionBy("shard", "n_ids", "last_key").text(path))


def _files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(contents, shards)``: ``shard, content``, and from the folder names ``shard, base, last_key``.

    ``base`` counts the ids of all shards before. There is one row for each file.
    """
    files = spark.read.format("binaryFile").load(path)
    shard = F.col("shard").cast("long").alias("shard")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.select(shard, F.col("n_ids").cast("long").alias("n_ids"), F.col("last_key").cast("long").alias("last_key"))
    return files.select(shard, "content"), shards.select(
        "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"), "last_key")


def _rows(shard: Shard, numbers: np.ndarray) -> list[pa.Array]:
    """``at, ids`` of documents of a shard: the ids before each in the shard, and its own."""
    starts, lengths = shard.offsets[numbers], shard.offsets[numbers + 1] - shard.offsets[numbers]
    ends = np.concatenate([[0], np.cumsum(lengths)]) * 4
    in_order = len(numbers) and (np.diff(numbers) == 1).all()
    ids = shard.ids[starts[0]:starts[0] + ends[-1] // 4] if in_order else shard.ids[ranges(starts, lengths)]
    return [pa.array(starts), pa.Array.from_buffers(pa.binary(), len(numbers), [
        None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(ids.astype("<u4"))])]


def look_up(spark: SparkSession, path: str, wanted: DataFrame, key: str = "key") -> DataFrame:
    """``key, start, ids`` of the documents with the given keys, as :func:`read_shards` lists them.

    Each key goes to the one shard whose range holds it and through that shard's
    index, so no shard is searched and those without wanted keys are not opened.
    Keys that no document has, and null keys, give no row; repeated ones count once.
    """
    contents, shards = _files(spark, path)
    # Shards are in order of key: the first one that ends at the key or after it has it.
    ends = shards.where("last_key is not null").select(
        F.sort_array(F.collect_list(F.struct("last_key", "shard"))).alias("e")).scalar()
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(31))])
    place = F.aggregate(halves, F.lit(0), lambda n, step: n + F.when(
        (step <= F.size("e") - n) & (F.get("e", n + step - 1)["last_key"] < F.col("key")), step).otherwise(0))
    keys = wanted.select(F.col(key).cast("long").alias("key")).dropna().distinct().withColumn("e", ends)
    keys = keys.select("key", F.get("e", place)["shard"].alias("shard")).where("shard is not null")

    def read(asked: pa.Table, files: pa.Table) -> pa.Table:
        found = []
        for shard, data in zip(files["shard"].to_pylist(), files["content"]):
            opened = Shard(data.as_buffer())
            numbers = opened.find(asked["key"].to_numpy())
            numbers = numbers[numbers >= 0]
            found.append(pa.table([pa.array(np.full(len(numbers), shard)), pa.array(opened.keys[numbers]),
                                   *_rows(opened, numbers)], ["shard", "key", "at", "ids"]))
        return pa.concat_tables(found) if found else pa.table(
            [[]] * 4, pa.schema([("shard", pa.int64()), ("key", pa.int64()), ("at", pa.int64()), ("ids", pa.binary())]))

    opened = contents.join(keys.select("shard").distinct(), "shard", "left_semi")
    rows = keys.groupBy("shard").cogroup(opened.groupBy("shard")).applyInArrow(
        read, "shard long, key long, at long, ids binary")
    return rows.join(F.broadcast(shards.select("shard", "base")), "shard").select(
        "key", (F.col("base") + F.col("at")).alias("start"), "ids")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``key, start, ids``; ``ids`` holds 32-bit little-endian integers.

    ``start`` counts the ids of all documents before it, over all shards. Keys
    are looked up in each shard's index; documents that it does not list (with a
    null key, or one that came before) are taken by their place.
    """
    contents, shards = _files(spark, path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard = Shard(data.as_buffer())
                for at in range(0, shard.n_docs, 1000):
                    places = np.arange(at, min(at + 1000, shard.n_docs))
                    keys = shard.keys[places]
                    listed = (places >= shard.n_null) & ((places == shard.n_null) | (keys != shard.keys[places - 1]))
                    numbers = np.where(listed, shard.find(keys), places)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(places), number)), pa.array(keys, mask=places < shard.n_null),
                        *_rows(shard, numbers)], ["shard", "key", "at", "ids"])

    rows = contents.mapInArrow(documents, "shard long, key long, at long, ids binary")
    # One small row for each file of millions of ids.
    return (rows.join(F.broadcast(shards.select("shard", "base")), "shard")
            .select("key", (F.col("base") + F.col("at")).alias("start"), "ids"))


def document_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` as shards and list them as read back.

    ``doc_id, start, n_tokens, ids_crc32``; the end id counts. No documents
    give no rows.
    """
    path = scratch_path(spark, "id-shards")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    write_shards(docs, path, tokenizer_file(tokenizer))
    if not _has_shards(spark, path):
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_shards(spark, path).select(
        F.col("key").alias("doc_id"), "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def _has_shards(spark: SparkSession, path: str) -> bool:
    """An empty table leaves no shard folders, so there is nothing to infer columns from."""
    return "shard" in spark.read.format("binaryFile").load(path).columns
