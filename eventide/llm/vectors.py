"""The vectors with the largest inner products, found exactly.

Every vector is summed up at several resolutions: for each of its segments the
mean and the deviation. From these, the product of two segments of length ``n``
is at most ``n * (mean * mean' + deviation * deviation')``, which is the same as
a lower bound on their distance. A search goes from coarse to fine segments,
drops what cannot reach a query's best scores so far, and computes the exact
products of the rest.

Queries and candidates are cut into blocks, and each pair of blocks is one
group of a grouped map, so memory and task size do not grow with the table.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
BEST = 10
#: Segments at each resolution; the last one leaves few rows to compare.
SEGMENTS = (16, 48)
BLOCK_ROWS = 4096
#: Candidates that are bounded and scored at a time.
STEP = 1024
#: Products computed at a time.
PAIRS = 1 << 16
_EXACT = 2.0 ** 53
_LONG = 2 ** 63 - 1


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(False)
    return out


def summaries(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, scaled so that a product of two rows is the bound."""
    parts = np.array_split(rows, min(segments, rows.shape[1]), axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    return np.hstack([np.stack([p.mean(1) for p in parts], 1) * root,
                      np.stack([p.std(1) for p in parts], 1) * root])


def best_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  best: int) -> tuple[np.ndarray, np.ndarray, list[int], int]:
    """``(query, id, score)`` of each query's ``best`` highest products, ties to smaller ids.

    Rows with the query's own id do not count. Values are whole numbers. Beyond
    what doubles hold exactly, products are computed with Python's integers.
    The last value returned is the number of products that were computed.
    """
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    exact = largest < _EXACT
    if not exact:
        whole = np.vectorize(int, otypes=[object])
        queries, rows = whole(queries), whole(rows)
    levels = [(summaries(queries, n), summaries(rows, n)) for n in SEGMENTS] if exact else []
    slack = 1 + largest * 1e-9  # for the rounding of means and deviations
    least = np.full(len(queries), -np.inf)
    query, found, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, rows.dtype)
    computed = 0

    def take(q: np.ndarray, c: np.ndarray) -> None:
        """Compute these products and keep each query's best."""
        nonlocal query, found, score, computed
        computed += len(q)
        parts = [(queries[q[i:i + PAIRS]] * rows[c[i:i + PAIRS]]).sum(1) for i in range(0, len(q), PAIRS)]
        query = np.concatenate([query, q])
        found = np.concatenate([found, ids[c]])
        score = np.concatenate([score, *parts])
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept, last = rank < best, rank == best - 1
        least[query[last]] = score[last]
        query, found, score = query[kept], found[kept], score[kept]

    for at in range(0, len(rows), STEP):
        columns = np.arange(at, min(at + STEP, len(rows)))
        open_ = ids[columns] != query_ids[:, None]
        bound = None
        for of_query, of_row in levels:
            some = np.flatnonzero(open_.any(0))
            columns, open_ = columns[some], open_[:, some]
            bound = of_query @ of_row[columns].T + slack
            open_ &= bound >= least[:, None]
        if bound is not None and len(columns) > 4 * best:
            # The rows with the highest bounds raise the score that the others have to reach.
            likely = np.argpartition(np.where(open_, -bound, np.inf), 2 * best, axis=1)[:, :2 * best]
            first = np.zeros_like(open_)
            np.put_along_axis(first, likely, True, axis=1)
            q, c = np.nonzero(first & open_)
            take(q, columns[c])
            open_ &= ~first & (bound >= least[:, None])
        q, c = np.nonzero(open_)
        take(q, columns[c])
    return query_ids[query], found, [max(-_LONG - 1, min(_LONG, int(s))) for s in score], computed


def nearest(vectors: DataFrame, queries: DataFrame, best: int = BEST, *, key: str = "vec_id",
            vector: str = "embedding", scale: float = SCALE, block_rows: int = BLOCK_ROWS
            ) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``best`` rows of ``vectors`` for each query.

    Both tables have ``key`` and ``vector``. The score is the inner product of
    ``floor(scale * x)`` over all components ``x``, as a long (at its limits
    where it would not fit); equal scores rank by key. Rows without key, and
    vectors that are null or hold null or non-finite components (also once
    scaled), take no part.
    Shorter vectors count as filled up with zeros. Repeated queries count once.
    """
    def clean(df: DataFrame) -> DataFrame:
        x = F.col(vector).cast("array<double>")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v * F.lit(float(scale))) < F.lit(float("inf"))))
        return df.select(F.col(key).cast("long").alias("id"), x.alias("x")).where(
            F.col("id").isNotNull() & x.isNotNull() & fine)

    candidates, asked = clean(vectors), clean(queries).dropDuplicates(["id"])
    blocks = vectors.count() // block_rows + 1
    query_blocks = queries.count() // block_rows + 1

    def placed(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.select(F.pmod(F.xxhash64("id", F.lit(own)), F.lit(count)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))
                                   ).alias(other),
                         F.lit(own == "query_block").alias("asks"), "id", "x")

    rows = (placed(asked, "query_block", query_blocks, "block", blocks)
            .unionByName(placed(candidates, "block", blocks, "query_block", query_blocks)))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        offsets = table["x"].combine_chunks()
        values = np.floor(matrix(offsets, int(np.diff(offsets.offsets.to_numpy()).max(initial=1))) * scale)
        ids = table["id"].to_numpy()
        query, found, score, _ = best_products(values[asks], ids[asks], values[~asks], ids[~asks], best)
        return pa.table({"query_id": query, "vec_id": found, "score": pa.array(score, pa.int64())})

    some = (rows.groupBy("query_block", "block")
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (some.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all ``embeddings``."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
