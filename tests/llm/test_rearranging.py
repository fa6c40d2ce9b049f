"""Fill-in-the-middle examples and collapsed runs against plain versions."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import infill, periodic

# Texts made up for these tests.
TEXTS = [None, "", "\n", "one", "one\n", "a\nb\nc", "a\r\n\n\nnaïve 日本\n😀\nend", "has <S> in it\nb\n", "<", "x" * 9 + "\n",
         "line of words\n" * 5000, "1\n2\n3\n4\n5\n6\n7\n8\n9"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(8 * len(TEXTS))]
    return spark.createDataFrame([*rows, (None, "a\nb", "x"), rows[5]], "doc_id long, text string, n string").repartition(3)


def test_middle_moves_and_comes_back(docs):
    example = infill.fill_in_middle("text", "doc_id", rate=80)
    rows = docs.select("doc_id", "text", example.alias("e")).select(
        "*", infill.restore(F.col("e")).alias("again")).collect()
    forms = set()
    for r in rows:
        text, e = r.text or "", r.e
        drawn = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
        if not text or "<S>" in text or h[2] % 100 >= 80:
            expected = "plain", None, None, text
        elif h[3] % 100 < 50:
            expected = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            expected = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert tuple(e) == (len(lines), *expected)
        assert r.again == text
        forms.add(e.form)
    assert forms == {"plain", "psm", "spm"} and len(rows) == docs.count()


def test_lyndon_lengths_equal_their_definition():
    rng = random.Random(1)
    for _ in range(1500):
        word = [rng.randrange(4) for _ in range(rng.randint(1, 13))]
        ranks = {c: i for i, c in enumerate(sorted(set(word)))}
        word = [ranks[c] for c in word]
        expected = [max(j - i for j in range(i + 1, len(word) + 1)
                        if all(word[i:j] < word[k:j] for k in range(i + 1, j))) for i in range(len(word))]
        assert periodic.lyndon_lengths(word) == expected


def plain_runs(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if len(part) >= max(6, 4 * q) and not any(
                    q % d == 0 and part[d:] == part[:-d] for d in range(1, q)):
                found.add((i, len(part), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_all_periods_tried(spark):
    rng = random.Random(2)
    texts = [None, "", "  ", "w " * 3000, "a b " * 4]
    for _ in range(1500):
        words = []
        while len(words) < rng.randint(0, 60):
            if rng.random() < 0.5:
                words += [rng.choice("ab") for _ in range(rng.randint(1, 5))] * rng.randint(1, 7)
            else:
                words.append(rng.choice("abcdefgh"))
        texts.append(" \n".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for r in df.select("text", periodic.collapse_runs("text").alias("f")).collect():
        words = (r.text or "").split()
        runs = plain_runs(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(x) for x in r.f.runs] == runs and r.f.n_words == len(words)
        assert r.f.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_names_the_strongest_run(spark):
    text = "a b " * 5 + "c c c c c c c d " + "e f g " * 4 + "h h h h h h h"
    row = periodic.run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    one, two = sorted(row.collect())
    assert tuple(one)[1:6] == (4, 10, 7, 1, 7000)
    assert one.runs_sha256 == sha("0,10,2\n10,7,1\n18,12,3\n30,7,1\n")
    assert one.collapsed_sha256 == sha("a b c d e f g h")
    assert tuple(two)[1:] == (0, None, None, None, None, sha(""), sha(""))


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert none.select(infill.fill_in_middle("text", "doc_id").alias("e")).count() == 0
    assert periodic.run_report(none).count() == 0


def test_long_word_lists_in_one_batch():
    out = periodic._collapsed(pa.array(["a b c " * 100_000, None]))
    assert out.to_pylist()[0]["runs"] == [{"start": 0, "length": 300_000, "period": 3}]
