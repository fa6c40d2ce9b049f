"""Operators on text against plain versions of what they compute."""

import hashlib
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import (bpe, credentials, fingerprints, jaccard, packing, shards, toxicity,
                          unigram, url_rules, vectors, warc)

# Texts made up for these tests, among them made-up credentials.
ODD = [None, "", " ", "one", "two  words ", "  lead\n\ntext\t", "naïve 日本 語 😀😀 x", "a b c d e f g",
       "a b c d e f g", "A B C D E F h", "it's 123abc, ok... <|endoftext|>", "w " * 3000,
       'PASSWORD = "hunter2!" token=token: abcdefg', "secret=abc secret=abcdef",
       "AKIA" + "A" * 16 + " " + "0f" * 15]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, start long").repartition(3)


@pytest.fixture(scope="module")
def expected_ids():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_shards_restore_every_document_in_order(spark, docs, expected_ids):
    path = shards.scratch_path(spark, "test-shards")
    shards.write_shards(docs, path, bpe.tokenizer_file(), shard_ids=500)
    rows = sorted(shards.read_shards(spark, path).collect(), key=lambda r: r.start)
    assert [r.key for r in rows] == list(range(len(ODD)))
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [i + [2] for i in expected_ids]
    assert [r.start for r in rows] == np.cumsum([0] + [len(i) + 1 for i in expected_ids[:-1]]).tolist()


def test_wanted_documents_are_read_through_the_index(spark, docs):
    path = shards.scratch_path(spark, "test-lookup")
    rows = docs.select((F.col("doc_id") * 3).alias("doc_id"), "text").union(
        spark.createDataFrame([(None, "no key")], "doc_id long, text string"))
    shards.write_shards(rows, path, bpe.tokenizer_file(), shard_ids=20)
    whole = {r.key: (r.start, r.ids) for r in shards.read_shards(spark, path).collect()}
    assert len(whole) == len(ODD) + 1
    wanted = spark.createDataFrame([(k,) for k in [None, -1, 0, 1, 2, 3, 3, 12, 30, 42, 43, 1000]], "id long")
    got = shards.look_up(spark, path, wanted, "id").collect()
    assert {r.key: (r.start, r.ids) for r in got} == {k: whole[k] for k in (0, 3, 12, 30, 42)} and len(got) == 5


def test_keyed_lookup_finds_all_keys_and_no_others():
    keys = list(range(0, 30_000, 3))
    shard = shards.Shard(shards.pack_shard([None, *keys, keys[-1]], np.full(len(keys) + 2, 2),
                                           np.arange(2 * len(keys) + 4), 4))
    assert all(shard.get(k).tolist() == [2 * i + 2, 2 * i + 3] for i, k in enumerate(keys))
    assert all(shard.get(k + 1) is None for k in keys)


def test_packing_keeps_every_id_once_without_gaps(docs, expected_ids):
    rows = packing.pack_documents(docs, bpe.tokenizer_file(), capacity=64, block_ids=900).collect()
    parts, places = {}, {}
    for r in rows:
        parts.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == 64 or r.piece == 0
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in parts.items()} == {
        i: ids + [0] for i, ids in enumerate(expected_ids)}
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == np.cumsum([0] + [n for _, n in found[:-1]]).tolist()
        assert sum(n for _, n in found) <= 64


def test_best_fit_takes_the_fullest_and_closes_it_first():
    bins = packing.BestFit(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4, 9, 8, 1)] == [
        (0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (2, 9)]
    full = packing.BestFit(10, 1)
    assert [full.place(n) for n in (6, 7, 3)] == [(0, 0), (1, 0), (1, 7)]


def word_sets(texts):
    out = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    return out


def test_similar_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD)
    for _ in range(6):
        base = rng.choice(words, 90).tolist()
        for edits in rng.integers(0, 6, 25):
            copy = list(base)
            for at in rng.integers(0, 90, edits):
                copy[at] = str(rng.choice(words))
            texts.append(" ".join(copy))
    sets = word_sets(texts)
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = sorted(map(tuple, jaccard.similar_groups(df).collect()))
    assert got == [(i, len(s), root(i)) for i, s in enumerate(sets)]


def test_pieces_have_the_best_score_and_restore_the_text(spark, docs):
    from tokenizers import Tokenizer, models
    pieces = unigram.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], unigram.MODEL_FILE))
    names = [t.decode("utf-8", "replace") for t in pieces.texts]
    for byte, i in enumerate(pieces.byte_ids):
        names[i] = f"<0x{byte:02X}>"
    names[0] = "<unk>"
    plain = Tokenizer(models.Unigram(list(zip(names, pieces.scores.tolist())), 0, True))
    texts = [t for t in ODD if t and t.isascii()]
    bounds, ids = unigram.PieceEncoder(pieces).encode(pa.array(texts))
    for i, t in enumerate(texts):
        own, other = ids[bounds[i]:bounds[i + 1]], plain.encode(" " + t).ids
        assert pieces.scores[own].sum() == pytest.approx(pieces.scores[other].sum())
    codec = unigram.PieceCodec(spark)
    rows = docs.select("text", codec.decode(codec.encode("text")).alias("again")).collect()
    assert all(r.again == (r.text or "") for r in rows)


def test_long_words_have_the_same_pieces_as_in_parts(monkeypatch):
    pieces = unigram.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], unigram.MODEL_FILE))
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdeinrst語é😀"), n)) for n in (1, 40, 513, 700)]
    bounds, ids = unigram.PieceEncoder(pieces).encode(pa.array(words))
    monkeypatch.setattr(unigram, "_LONG_WORD", 1 << 20)
    other_bounds, other = unigram.PieceEncoder(pieces).encode(pa.array(words))
    assert bounds.tolist() == other_bounds.tolist() and ids.tolist() == other.tolist()
    started = time.monotonic()
    monkeypatch.undo()
    unigram.PieceEncoder(pieces).encode(pa.array(["letters" * 60_000]))
    assert time.monotonic() - started < 30


def test_pieces_of_many_texts_need_little_memory():
    pieces = unigram.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], unigram.MODEL_FILE))
    texts = pa.array(["a bc " * 20_000] * 100)
    encoder = unigram.PieceEncoder(pieces)
    one = unigram.encoded(texts[:1], encoder)[0]
    tracemalloc.start()
    try:
        assert unigram.encoded(texts, encoder).unique().to_pylist() == [one.as_py()]
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_fingerprints_compare_with_the_next_document(docs):
    rows = {r.doc_id: r for r in fingerprints.edit_trial(docs).collect()}
    assert sorted(rows) == list(range(len(ODD)))
    for i, t in enumerate(ODD):
        t, after = t or "", ODD[i - 1] or ""
        edited = t[:len(t) - len(t) // 3] + after[:len(t) // 3]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(t)
    assert rows[7].fingerprint == rows[8].fingerprint and rows[8].near_next == 1


@pytest.mark.parametrize("radius", [3, fingerprints.RADIUS])
def test_near_groups_equal_all_pairs(spark, radius):
    rng = np.random.default_rng(5)
    values = [int.from_bytes(rng.bytes(16)) for _ in range(8)]
    for v in list(values):
        for _ in range(12):
            v ^= sum(1 << int(b) for b in set(rng.integers(0, 128, radius - 1 + int(rng.integers(0, 4)))))
            values.append(v)
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= radius:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    df = spark.createDataFrame([(i, f"{v:032x}") for i, v in enumerate(values)],
                               "doc_id long, fingerprint string")
    got = {r.fingerprint: r.near_id for r in fingerprints.near_groups(df, radius).collect()}
    assert got == {f"{v:032x}": root(i) for i, v in enumerate(values)}


def test_edited_texts_are_near(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(20):  # made-up texts, each with a copy in which a few words are replaced
        text = [f"word{n}" for n in rng.integers(0, 2000, 400)]
        edited = list(text)
        for at in range(20, 400, 80):
            edited[at] = "edited"
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(edited))]
    trial = fingerprints.edit_trial(spark.createDataFrame(rows, "doc_id long, text string"))
    near = trial.join(fingerprints.near_groups(trial), "fingerprint")
    assert {r.doc_id: r.near_id for r in near.collect()} == {i: i - i % 2 for i in range(40)}


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(900):
        text, toxic = rng.choice(words, 40).tolist(), i % 5 == 0
        if toxic:  # made-up insults, inflected like other words
            for _ in range(3):
                text[int(rng.integers(0, 40))] = "grumbl" + str(rng.choice(["er", "ing", "ed", "y"]))
        rows.append((i, " ".join(text), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    small = toxicity.Settings(bits=18)
    weights = toxicity.train(df.where("doc_id < 600"), settings=small)
    scored = toxicity.score(df.where("doc_id >= 600"), weights, settings=small).collect()
    assert all((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)
    empty = spark.createDataFrame([(None,), ("",)], "text string")
    assert len({r.score for r in toxicity.score(empty, weights, settings=small).collect()}) == 1


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://example.com/en/a?b", "example.com/en/", "block"),
    ("http://WWW.example.com/en/a", "www.example.com/en/", "allow"),
    ("https://a.example.com/de/", "com/", "allow"), ("http://x.net/fr/1", "net/fr/", "block"),
    ("http://x.net/fr", None, "allow"), ("http://example.com", None, "allow"),
    ("example.com/en/", None, "allow"), (None, None, "allow")])
def test_most_specific_rule_wins(spark, url, rule, verdict):
    row = url_rules.judge_urls(spark.createDataFrame([(url,)], "url string")).first()
    assert (row.rule, row.verdict) == (rule, verdict)


def test_secret_spans_equal_plain_matching(docs):
    kinds = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                                   r"([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    found = credentials.find_secrets(docs)
    for r in credentials.mask_secrets(found.withColumnRenamed("key", "other").withColumn("full", found.text)
                                      ).collect():
        spans = sorted((m.start(), k, m.end(), name) for k, (name, p, group, least) in enumerate(kinds)
                       for m in p.finditer(r.full or "") if len(m[group]) >= least)
        assert [tuple(s) for s in r.secrets if s["rank"] < 3] == spans
        assert (credentials.MASK in (r.text or "")) == bool(r.secrets)


def test_vector_search_equals_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(300, 16)).round(1).tolist())]
    rows += [(300, None), (301, [None] * 16), (302, [float("nan")] * 16), (303, rows[0][1]), (304, [1e307] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vectors.nearest(df, df.where("vec_id % 20 = 0"), 5, block_rows=70).collect()))
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows if v and i not in (301, 302, 304)}
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == sorted(expected)


def test_few_products_are_computed_for_clustered_vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 64))
    rows = np.floor(200 * (np.repeat(centres, 50, 0) + rng.normal(scale=0.1, size=(2000, 64))))
    ids = np.arange(2000)
    query, found, score, computed = vectors.best_products(rows[::50], ids[::50], rows, ids, 10)
    products = rows[::50] @ rows.T
    products[np.arange(40), ids[::50]] = -np.inf
    assert score == (-np.sort(-products, axis=1)[:, :10]).ravel().tolist()
    assert computed < 40 * 2000 / 5


def test_archive_records_refer_to_their_response(spark):
    page = "<html lang=en><title>A &amp; B</title><body><p>One<script>x</script><p>Two <a href='/c'>c</a>"
    pages = spark.createDataFrame([(1, "http://a/", page), (2, None, None)], "page_id long, url string, html string")
    rows = warc.derive(warc.responses(pages)).collect()
    assert Counter(r.warc_type for r in rows) == {"metadata": 2, "conversion": 2}
    one = {r.warc_type: r for r in rows if r.page_id == 1}
    assert one["metadata"].refers_to == one["conversion"].refers_to
    assert one["metadata"].block == "title: A & B\r\nlanguage: en\r\noutlink: /c\r\n"
    assert one["conversion"].block == "A & B\nOne\nTwo c"
    assert f"WARC-Refers-To: {one['metadata'].refers_to}\r\n" in one["conversion"].header
    for r in rows:
        assert r.content_length == len(r.block.encode()) and r.block_digest == warc.digest(r.block.encode())


def test_archive_records_keep_what_the_response_says(spark):
    # A made-up response with its own id, digest, date and headers.
    own = ("<urn:uuid:1>", "sha1:ABC", "2026-01-02T03:04:05Z", "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n")
    pages = spark.createDataFrame([(1, "http://a/", "<p>x", *own), (2, "http://b/", "<p>y", *[None] * 4)],
                                  "page_id long, url string, html string, record_id string, payload_digest string, "
                                  "date string, http_headers string")
    rows = {(r.page_id, r.warc_type): r for r in warc.derive(warc.responses(pages)).collect()}
    for kind in ("metadata", "conversion"):
        row = rows[1, kind]
        assert (row.refers_to, row.source_digest) == own[:2]
        assert f"WARC-Refers-To: {own[0]}\r\n" in row.header and f"WARC-Date: {own[2]}\r\n" in row.header
        assert rows[2, kind].source_digest == warc.digest(b"<p>y") and warc.NO_DATE in rows[2, kind].header
    assert rows[1, "metadata"].block == "http-content-type: text/html\r\n"


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("doc_id < 0").select("doc_id", "text")
    codec = unigram.PieceCodec(spark)
    assert none.select(codec.decode(codec.encode("text"))).count() == 0
    vector = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.nearest(vector, vector).count() == 0
    page = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.derive(warc.responses(page)).count() == 0 == url_rules.judge_urls(page).count()
    assert jaccard.similar_groups(none).count() == 0
    assert packing.pack_documents(none, bpe.tokenizer_file()).count() == 0
    assert credentials.find_secrets(none).count() == 0
    assert fingerprints.edit_trial(none).count() == 0
