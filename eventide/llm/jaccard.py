"""Groups of documents whose sets of word n-grams are similar, found exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches
3/4, and a group is what links connect. The join works on prefixes of the sets
under one global order of shingles: similar sets share at least ``k`` shingles
among the first ``size / 4 + k`` of each. Its steps, none of which loses a link:

1. *Support.* In the order of their hashes, a document needs several shingles
   of its prefix in common with others. Most have none and are done here.
2. *Copies.* Documents with equal sets become one. Near copies are linked to a
   leader that shares a min-hash, after the exact similarity is computed, so
   that a large group of near copies costs one comparison a member.
3. *Token combinations.* What may still link different groups is joined on
   prefixes ordered from rare to frequent shingles. Rare ones are indexed one
   by one, frequent ones in combinations of two from a longer prefix, since a
   common passage gives every single shingle in it a long list. Candidates are
   verified on the whole sets.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import components, save
from eventide.llm.words import hashed_words, mix64, slices

SHINGLE_WORDS = 5
#: Shingles in more documents than this are indexed in combinations.
FREQUENT = 32
#: Shingles of one task that are counted together before the shuffle.
BLOCK_SHINGLES = 1_000_000
LEADERS = 8
ROUNDS = 2


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer words than a shingle has one, the whole sequence; a null
    text or one without words has none.
    """
    out: list[np.ndarray] = []
    for start, end in slices(texts):
        bounds, hashes, _ = hashed_words(texts.slice(start, end - start))
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            joined = mix64(joined + hashes[i:i + len(joined)])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                out.append(np.unique(joined[a:b - words + 1]))
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for i in range(a, b):
                    whole = mix64(whole + hashes[i:i + 1])
                out.append(whole)
            else:
                out.append(np.zeros(0, np.uint64))
    return out


def extra(size: int) -> int:
    """How many shingles longer than ``size / 4`` a set's prefix is."""
    return size // 10 + 1


def _array(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(s) for s in sets])
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), _array(flat))


def _prefix_block(sets: list[np.ndarray], ids: np.ndarray) -> pa.RecordBatch:
    """One block of documents as rows ``token, id, n, size, copy_hi, copy_lo``.

    Each document has a row of its own with ``size``, a hash of its set, and in
    ``n`` its number of prefix shingles that others in the block have as well.
    Other blocks learn of such a shingle from one row without ``id``. The rest
    of the prefix shingles go out one by one, with their document.
    """
    heads = [s[:len(s) // 4 + extra(len(s))] for s in sets]
    owner = np.repeat(np.arange(len(ids)), [len(h) for h in heads])
    tokens = np.concatenate([*heads, np.zeros(0, np.uint64)])
    order = np.argsort(tokens)
    tokens, owner = tokens[order], owner[order]
    first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])[:len(tokens)])
    counts = np.diff(np.append(first, len(tokens)))
    shared = np.repeat(counts > 1, counts)
    single, common = ~shared, first[counts > 1]
    local = np.bincount(owner[shared], minlength=len(ids))
    digests = np.frombuffer(b"".join(hashlib.blake2b(s, digest_size=16).digest() for s in sets),
                            np.int64).reshape(-1, 2)
    others = int(single.sum()) + len(common)
    none = pa.nulls(others, pa.int64())
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([_array(tokens[single]), _array(tokens[common]),
                          _array(mix64(ids.view(np.uint64)))]),
        pa.concat_arrays([pa.array(ids[owner[single]]), pa.nulls(len(common), pa.int64()),
                          pa.array(ids)]),
        pa.array(np.concatenate([np.zeros(others, np.int64), local])),
        pa.concat_arrays([none, pa.array([len(s) for s in sets], pa.int64())]),
        pa.concat_arrays([none, pa.array(digests[:, 0])]),
        pa.concat_arrays([none, pa.array(digests[:, 1])])],
        ["token", "id", "n", "size", "copy_hi", "copy_lo"])


def support(docs: DataFrame) -> DataFrame:
    """``id, size, copy_hi, copy_lo, support`` of documents ``id, text`` (step 1).

    ``support`` counts the document's prefix shingles that others have too. A
    shingle crosses the shuffle once per block of documents at most, so common
    passages and large groups of copies do not pile up in one task.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        held = 0
        for batch in batches:
            found = shingle_sets(batch.column(1))
            sets += found
            ids.append(batch.column(0).to_numpy(False))
            held += sum(map(len, found))
            if held > BLOCK_SHINGLES:
                yield _prefix_block(sets, np.concatenate(ids))
                sets, ids, held = [], [], 0
        if sets:
            yield _prefix_block(sets, np.concatenate(ids))

    rows = docs.select("id", "text").mapInArrow(
        blocks, "token long, id long, n long, size long, copy_hi long, copy_lo long")
    same = Window.partitionBy("token")
    elsewhere = (F.count("*").over(same) > 1) & F.col("size").isNull()
    return (rows.withColumn("n", F.col("n") + elsewhere.cast("long")).where("id is not null")
            .where("n > 0 or size is not null").groupBy("id")
            .agg(F.max("size").alias("size"), F.max("copy_hi").alias("copy_hi"),
                 F.max("copy_lo").alias("copy_lo"), F.sum("n").alias("support")))


def with_sets(docs: DataFrame) -> DataFrame:
    """``id, tokens`` and ``ROUNDS`` min-hashes of documents ``id, text``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                found = shingle_sets(batch.column(1).slice(start, end - start))
                least = [np.array([mix64(s ^ np.uint64(r + 1)).min() for s in found], np.uint64)
                         for r in range(ROUNDS)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), _lists(found), *map(_array, least)],
                    ["id", "tokens", *[f"least{r}" for r in range(ROUNDS)]])

    return docs.select("id", "text").mapInArrow(
        sets, "id long, tokens array<long>, " + ", ".join(f"least{r} long" for r in range(ROUNDS)))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity."""
    if 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
        return False
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = int((b[at] == a).sum())
    return 100 * both >= 75 * (len(a) + len(b) - both)


def leader_links(sets: DataFrame, least: str) -> DataFrame:
    """Links ``a, b`` between documents and a leader with the same min-hash (step 2).

    Rows are dealt out by ranges of min-hash and a random order within, so a
    group too large for a task spreads over several, each with its own leader.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, leaders = None, []
        for batch in batches:
            found: list[tuple[int, int]] = []
            tokens = batch.column(2)
            flat, bounds = tokens.values.to_numpy(), tokens.offsets.to_numpy()
            for i, (k, doc) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                own = flat[bounds[i]:bounds[i + 1]]
                if k != key:
                    key, leaders = k, []
                to = next((name for name, other in leaders if similar(own, other)), None)
                if to is not None:
                    found.append((to, doc))
                elif len(leaders) < LEADERS:
                    leaders.append((doc, own.copy()))
            yield pa.RecordBatch.from_arrays([pa.array([x[j] for x in found], pa.int64())
                                              for j in (0, 1)], ["a", "b"])

    return (sets.select(least, "id", F.sort_array("tokens").alias("tokens"),
                        F.xxhash64("id", F.lit(least)).alias("place"))
            .repartitionByRange(least, "place").sortWithinPartitions(least, "place")
            .drop("place").mapInArrow(links, "a long, b long"))


def shared_between(sets: DataFrame, tokens: Column) -> DataFrame:
    """``id, token, documents``: the given tokens of each row that occur in several groups."""
    rows = sets.select("id", "group", F.explode(tokens).alias("token"))
    across = (rows.groupBy("token").agg(F.count("*").alias("documents"), F.min("group").alias("low"),
                                        F.max("group").alias("high"))
              .where("low <> high").select("token", "documents"))
    return rows.join(across, "token").select("id", "token", "documents")


def combination_links(sets: DataFrame) -> DataFrame:
    """All links ``a, b`` between documents of different groups (step 3).

    ``sets`` has ``id, group, size, tokens``.
    """
    head = F.slice("tokens", F.lit(1), (F.floor(F.col("size") / 4) + extra_of("size")).cast("int"))
    enough = (shared_between(sets, head).groupBy("id").agg(F.count("*").alias("n")))
    left = save(sets.join(enough, "id").where(F.col("n") >= needed_of("size"))
                .select("id", "group", "size", "tokens"), "open-sets")
    # Shingles that no other group has come first in the order and need no index.
    ordered = (shared_between(left, F.col("tokens")).groupBy("id")
               .agg(F.array_sort(F.collect_list(F.struct("documents", "token"))).alias("shared")))
    own = F.col("size") - F.size("shared")
    prefixes = (left.select("id", "group", "size").join(ordered, "id")
                .withColumn("room", (F.floor(F.col("size") / 4) + 1 - own).cast("int")).where("room > 0")
                .withColumn("shared", F.transform(F.slice("shared", F.lit(1), F.col("room") + 1),
                                                  lambda s, i: s.withField("place", own + i + 1))))

    def key(hashed: Column, last: Column, tokens: int) -> Column:
        return F.struct(hashed.alias("key"), last.alias("last"), F.lit(tokens).alias("tokens"))

    rare = F.transform(F.filter(F.slice("shared", F.lit(1), F.col("room")),
                                lambda s: s["documents"] <= FREQUENT),
                       lambda s: key(s["token"], s["place"], 1))
    often = F.filter("shared", lambda s: s["documents"] > FREQUENT)
    pairs = F.flatten(F.transform(often, lambda x, i: F.transform(
        F.slice(often, i + 2, F.size(often)),
        lambda y: key(F.xxhash64(x["token"], y["token"]), y["place"], 2))))
    keys = save(prefixes.select("id", "group", "size", F.explode(F.concat(rare, pairs)).alias("k"))
                .select("id", "group", "size", "k.*"), "signatures")
    # Most members of a large group are like the one with the fewest shingles of its own.
    heads = keys.groupBy("key").agg(F.min(F.struct("last", "id", "size", "group")).alias("head"))
    near = (keys.join(heads, "key").where(F.col("group") != F.col("head.group"))
            .where(_in_prefixes("size", "last", "head.size", "head.last")))
    first = save(_verified(near.select(F.col("head.id").alias("a"), F.col("id").alias("b")), left),
                 "head-links")
    merged = components(_between_groups(first, left)).withColumnRenamed("id", "group")
    keys = (keys.join(merged, "group", "left")
            .withColumn("group", F.coalesce("component", "group")).drop("component"))
    mixed = (keys.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low <> high").select("key"))
    keys = save(keys.join(mixed, "key"), "open-signatures")
    one, two = (keys.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "group", "size", "last")],
                            *([F.col("tokens")] if side == "a" else []))
                for side in "ab")
    pairs = (one.join(two, "key").where("id_a < id_b and group_a <> group_b")
             .where(_in_prefixes("size_a", "last_a", "size_b", "last_b")))
    return first.union(_verified(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), left))


def _in_prefixes(size: str, last: str, other_size: str, other_last: str) -> Column:
    """Whether a shared key lies in the prefixes that these two sizes call for.

    Sets of sizes ``x`` and ``y`` must share ``3 / 7 * (x + y)`` shingles, which is
    more than a prefix for partners of any size allows for.
    """
    return F.least(F.col(size) - F.col(last), F.col(other_size) - F.col(other_last)) + F.col(
        "tokens") >= 3 * (F.col(size) + F.col(other_size)) / 7


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct pairs ``a, b`` whose whole sets reach the similarity."""
    both = (pairs.distinct().join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("y")), "b")
            .withColumn("both", F.size(F.array_intersect("x", "y"))))
    return both.where(100 * F.col("both") >= 75 * (F.size("x") + F.size("y") - F.col("both"))).select("a", "b")


def _between_groups(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents as links ``a, b`` between their groups."""
    group = sets.select("id", "group")
    return (links.join(group.toDF("a", "x"), "a").join(group.toDF("b", "y"), "b")
            .select(F.col("x").alias("a"), F.col("y").alias("b")))


def extra_of(size: str) -> Column:
    return F.floor(F.col(size) / 10) + 1


def needed_of(size: str) -> Column:
    return F.floor(F.ceil(F.col(size) * 3 / 4) / 10) + 1


def similar_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key, n_shingles, component_id``.

    ``component_id`` is the smallest key that links reach, the document's own
    if there is none. Documents without words have no shingles and no links.
    Rows with the same key count as one document, rows without key are left
    out, and other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    found = save(support(docs), "support")
    copies = (found.where(F.col("support") >= needed_of("size")).groupBy("copy_hi", "copy_lo")
              .agg(F.min("id").alias("id"), F.max("size").alias("size")))
    copies = save(copies, "copies")
    sets = save(with_sets(docs.join(copies.select("id"), "id", "left_semi").dropDuplicates(["id"])),
                "sets")
    links = save(reduce(DataFrame.union, [leader_links(sets, f"least{r}") for r in range(ROUNDS)]),
                 "links")
    near = components(links).withColumnRenamed("component", "group")
    grouped = save(copies.join(near, "id", "left").withColumn("group", F.coalesce("group", "id")),
                   "groups")
    sets = sets.join(grouped.select("id", "group", "size"), "id").select("id", "group", "size", "tokens")
    more = _between_groups(combination_links(sets), grouped)
    merged = components(more).withColumnRenamed("id", "group")
    labels = (grouped.join(merged, "group", "left")
              .select("copy_hi", "copy_lo", F.coalesce("component", "group").alias("component_id")))
    return (found.join(labels, ["copy_hi", "copy_lo"], "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of similar texts among all ``documents``."""
    return similar_groups(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
