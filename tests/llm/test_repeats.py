"""Removed repeats against a plain search of all windows."""

import random

import pytest

from eventide.llm import repeats


def plain_repeats(rows, window):
    """The words that stay, for distinct rows of key and text, in order of key."""
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = (text or "").split()
        covered = [False] * len(words)
        for at in range(len(words) - window + 1):
            part = tuple(words[at:at + window])
            if part in seen:
                covered[at:at + window] = [True] * window
            seen.add(part)
        out[key] = len(words), sum(covered), " ".join(w for w, gone in zip(words, covered) if not gone)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    shared = [[rng.choice(words) for _ in range(rng.randint(8, 60))] for _ in range(6)]
    texts = [None, "", " \n ", "one two", "w " * 4000, "a b " * 40, "same text " * 3]
    for _ in range(250):  # made-up documents around passages that many of them hold
        text = []
        for _ in range(rng.randint(1, 5)):
            text += rng.choice(shared) if rng.random() < 0.6 else rng.choices(words, k=rng.randint(1, 40))
            if rng.random() < 0.3:
                text[rng.randrange(len(text))] = "edited"
        texts.append(" ".join(text))
    return [(None, " ".join(shared[0])), *enumerate(texts)]


@pytest.mark.parametrize("window, passages", [(20, 1000), (20, 2), (5, 10), (1, 1000)])
def test_repeats_equal_all_windows_compared(spark, rows, window, passages):
    df = spark.createDataFrame([(k, t, "x", "y") for k, t in [*rows, *rows[5:40]]],
                               "doc_id long, text string, key string, tie string").repartition(5)
    out = repeats.drop_repeats(df, window=window, passages=passages)
    assert out.columns == ["doc_id", "text", "key", "tie", "repeats"]
    got = out.collect()
    assert len(got) == len(rows) + 35
    expected = plain_repeats(rows, window)
    assert all(tuple(r.repeats) == expected[r.doc_id] for r in got)


def test_automaton_tells_the_longest_known_stretch():
    rng = random.Random(5)
    word = [rng.choice("ab") for _ in range(80)]
    automaton = repeats.SuffixAutomaton()
    for end in range(1, len(word) + 1):
        text = "".join(word[:end])
        longest = max(n for n in range(end) if text[end - n:] in text[:end - 1] or not n)
        assert automaton.add(word[end - 1]) == longest


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.drop_repeats(none).count() == 0
