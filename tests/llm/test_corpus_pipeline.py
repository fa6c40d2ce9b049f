"""Each stage of the corpus pipeline on small tables made here, and all of them on given documents."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from eventide.llm.credentials import MASK
from eventide.session import scratch_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def labelled_dir(spark):
    """Made-up documents of which those with an insult are labelled toxic."""
    rng = np.random.default_rng(9)
    words = [f"word{i}" for i in range(200)]
    texts = []
    for i in range(900):
        text = rng.choice(words, 30).tolist()
        if i % 4 == 0:
            for _ in range(3):
                text[int(rng.integers(0, 30))] = "grumbler"
        texts.append((i, " ".join(text)))
    folder = scratch_path(spark, "labelled")
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.range(900).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"),
                            (F.col("id") % 4 == 0).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_toxic_documents_go_and_clean_ones_stay(spark, labelled_dir):
    docs = spark.read.parquet(f"{labelled_dir}/documents.parquet").union(table(spark, [(None, None), (-1, "")]))
    kept = pipeline.drop_toxic(spark, docs, labelled_dir)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {i for i in range(900) if i % 4} | {None, -1}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = table(spark, [(5, text), (3, text + " more"), (9, text), (4, "something else"), (6, ""), (7, None),
                         (None, text), (9, text)])
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 6, 7]


def test_credentials_are_masked_and_the_rest_stays(spark):
    # A made-up password.
    docs = table(spark, [(1, "so password = hunter22 it is"), (2, "no secrets here"), (3, None), (1, "password = hunter22")])
    rows = pipeline.mask_credentials(spark, docs, "").orderBy("doc_id", F.desc("n_chars")).collect()
    assert "hunter22" not in "".join(r.text or "" for r in rows) and len(rows) == 4
    assert f"so {MASK} it is" in [r.text for r in rows]
    assert all(r.n_chars == len(r.text or "") for r in rows) and rows[2].text == "no secrets here"


def test_all_documents_are_packed(spark):
    docs = table(spark, [(1, "some words"), (2, ""), (3, None), (4, "many words " * 3000)])
    rows = pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4}
    assert all(r.offset + r.length <= 2048 for r in rows)


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES[1:]])
def test_stages_take_empty_tables(spark, stage):
    assert stage(spark, table(spark, [(1, "x")]).where("doc_id < 0"), "").count() == 0


def test_every_stage_keeps_some_of_the_documents(spark, small_dir):
    out = pipeline.run(spark, small_dir)
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    packed = out.select("doc_id").distinct()
    assert 0.5 * docs.count() < packed.count() < docs.count()
    assert packed.join(docs, "doc_id", "left_anti").count() == 0
