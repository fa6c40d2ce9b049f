"""Toxicity scores from a linear model over hashed word n-grams and skip-grams.

The model is logistic regression trained with FTRL-proximal: every coordinate
has its own learning rate, and the L1 term keeps a weight at exactly zero until
the evidence for it is strong. What is left is a few thousand weights, which
are broadcast to score documents of any number and length.

Features of a text, each counted once: its words, their stems (the first
letters, since insults are inflected like other words), pairs of neighbouring
words, and pairs with one word between them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import hashed_words, mix64, slices

STEMS = (4, 5, 6)
THRESHOLD = 0.7


@dataclass(frozen=True)
class Settings:
    """``max_documents`` bounds the labelled documents that are trained on.

    ``bits`` is the size of the feature space, ``alpha`` and ``beta`` set the
    learning rates, ``l1`` and ``l2`` the regularisation.
    """

    max_documents: int = 8_000
    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.5
    passes: int = 3


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` of all features, with repeats; features are below ``2 ** bits``.

    Null texts and texts without words have none.
    """
    bounds, words, stems = hashed_words(texts, stems=STEMS)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    rows, found = [owner] * (1 + len(stems)), [words, *stems]
    for gap in (1, 2):
        pair = owner[gap:] == owner[:-gap]
        rows.append(owner[gap:][pair])
        found.append(mix64(words[:-gap][pair] * np.uint64(2 * gap + 1) + words[gap:][pair]))
    return (np.concatenate(rows),
            (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64))


def text_features(texts: pa.Array, bits: int) -> list[np.ndarray]:
    """The distinct features of each text."""
    out: list[np.ndarray] = []
    for start, end in slices(texts):
        rows, found = features(texts.slice(start, end - start), bits)
        both = np.unique((rows << bits) | found)
        at = np.searchsorted(both, np.arange(1, end - start) << bits)
        out += np.split(both & ((1 << bits) - 1), at)
    return out


class Ftrl:
    """FTRL-proximal state; the last position holds the intercept."""

    def __init__(self, settings: Settings):
        self.s = settings
        self.z = np.zeros((1 << settings.bits) + 1)
        self.n = np.zeros((1 << settings.bits) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, s = self.z[at], self.s
        l1 = np.where(at == len(self.z) - 1, 0.0, s.l1)  # the intercept is not held at zero
        step = (s.beta + np.sqrt(self.n[at])) / s.alpha + s.l2
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / step)

    def learn(self, at: np.ndarray, label: int, weight: float) -> None:
        at = np.append(at, len(self.z) - 1)
        w = self.weights(at)
        error = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * weight
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.s.alpha * w
        self.n[at] = n + error * error


def train(labelled: DataFrame, *, text: str = "text", label: str = "toxic",
          settings: Settings = Settings()) -> DataFrame:
    """The non-zero weights, ``position, weight``, learned from at most a bounded sample.

    ``labelled`` must hold no more than about ``settings.max_documents`` rows
    (see :func:`training_sample`): one task reads them all, as the updates of
    this method follow one another. Both labels weigh the same in total.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[np.ndarray] = []
        labels: list[int] = []
        for batch in batches:
            rows += text_features(batch.column(0), settings.bits)
            labels += batch.column(1).to_pylist()
        positive = sum(labels)
        weights = (len(labels) / 2 / max(1, len(labels) - positive),
                   len(labels) / 2 / max(1, positive))
        model = Ftrl(settings)
        order = np.random.default_rng(0)
        for _ in range(settings.passes):
            for i in order.permutation(len(rows)):
                model.learn(rows[i], labels[i], min(10.0, weights[labels[i]]))
        found = model.weights(np.arange(len(model.z)))
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])],
                                         ["position", "weight"])

    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
        F.xxhash64(text).alias("order"))
    return (rows.repartition(1).sortWithinPartitions("order", "label").select("text", "label")
            .mapInArrow(fit, "position long, weight double"))


def training_sample(labels: DataFrame, key: str, max_documents: int) -> DataFrame:
    """About ``max_documents`` rows of ``labels``, chosen by a hash of ``key``; all if fewer."""
    share = labels.select((F.lit(float(max_documents)) / F.greatest(F.count("*"), F.lit(1))
                           ).alias("share")).scalar()
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labels.where(place < share)


def score(docs: DataFrame, weights: DataFrame, *, text: str = "text",
          settings: Settings = Settings()) -> DataFrame:
    """Add ``score``, the model's probability that the text is toxic, to every row.

    ``weights`` comes from :func:`train` and is broadcast: its size is bounded
    by the feature space. Whole texts are read. Null and empty texts get the
    score of a text without features. A column named ``score`` is replaced.
    """
    found = weights.toArrow()
    dense = np.zeros((1 << settings.bits) + 1, np.float32)
    dense[found["position"].to_numpy()] = found["weight"].to_numpy()
    at = np.flatnonzero(dense)
    sent = docs.sparkSession.sparkContext.broadcast((at, dense[at]))

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = np.zeros((1 << settings.bits) + 1, np.float32)
        weight[sent.value[0]] = sent.value[1]
        for texts in batches:
            sums = [np.zeros(0)]
            for start, end in slices(texts):
                rows, found = features(texts.slice(start, end - start), settings.bits)
                known = weight[found] != 0
                both = np.unique((rows[known] << settings.bits) | found[known])
                sums.append(np.bincount(both >> settings.bits, minlength=end - start,
                                        weights=weight[both & ((1 << settings.bits) - 1)]))
            logit = np.concatenate(sums) + weight[-1]
            yield pa.array(1 / (1 + np.exp(-np.clip(logit, -35, 35))))

    return docs.withColumn("score", probability(text))


def held_out(key: str) -> F.Column:
    """Whether a document is kept from training: a third of all, by its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_weights(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Train on ``documents`` labelled in ``labels``, apart from those held out."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    # One row per document on both sides, so that no repeated id exceeds the bound.
    known = (labels.where(~held_out("doc_id") & F.col("toxic").isin(0, 1))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = training_sample(known, "doc_id", settings.max_documents)
    # The sample is bounded by max_documents, so it can be broadcast whatever the tables' size.
    sample = docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    return train(sample, settings=settings)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: ``doc_id, held_out, score, predicted``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return score(docs, learn_weights(spark, data_dir)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
