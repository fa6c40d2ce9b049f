"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on all rows that the stage
before it kept, and returns a DataFrame that is written as Parquet and read
again. All but the last return the columns of ``documents``. A null text counts
as an empty one everywhere, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import credentials, jaccard, packing, toxicity
from eventide.llm.bpe import tokenizer_file
from eventide.llm.components import save


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents whose toxicity score reaches the threshold.

    Each row is judged by its own text, so equal texts go or stay together.
    """
    scored = toxicity.score(docs, toxicity.learn_weights(spark, sf_dir))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: the one with the smallest id.

    Documents without words are similar to none. Rows that share an id are one
    document and go or stay together; rows without an id stay.
    """
    groups = jaccard.similar_groups(docs)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts masked.

    ``n_chars`` follows the new text where something was masked. Repeated rows
    are masked alike.
    """
    masked = credentials.mask_secrets(credentials.find_secrets(docs))
    return masked.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2,048 ids.

    An empty text has one piece, its end id. Every repeated row is packed.
    """
    return packing.placements(packing.pack_documents(docs, tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
