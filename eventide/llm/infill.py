"""Fill-in-the-middle examples: a text's middle lines moved behind the rest.

A text is cut into lines, two of whose ends are drawn from a hash of its key.
The three parts are put in one of two orders, each part behind its mark:

* ``psm``: prefix, suffix, middle;
* ``spm``: suffix, prefix, middle.

Line ends are found eight bytes at a time. The UTF-8 bytes are read as 64-bit
words, arithmetic on a word sets the high bit of each byte that ends a line,
and the number of set bits before a word tells which word holds the n-th line
end; one more multiplication finds the byte within it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import slices

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
SEED = 7
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW = ~_HIGH


def line_ends(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line feed."""
    other = words ^ (_ONES * np.uint64(0x0A))
    return ~(((other & _LOW) + _LOW) | other | _LOW)


def character_starts(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that begins a character (is not ``10xxxxxx``)."""
    return ~(words & ~(words << np.uint64(1))) & _HIGH


class Marked:
    """Marked bytes of a buffer, counted up to any byte and found by their number."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.below = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before byte ``at``."""
        word, inside = at >> 3, (at & 7).astype(np.uint64)
        before = (np.uint64(1) << (inside * np.uint64(8))) - np.uint64(1)
        return self.below[word] + np.bitwise_count(self.marks[word] & before)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The position of the marked byte that ``number`` others precede."""
        word = np.searchsorted(self.below, number, "right") - 1
        left = (number - self.below[word]).astype(np.uint64)
        # Byte i of `upto` counts the marks in bytes 0 to i of the word.
        upto = (self.marks[word] >> np.uint64(7)) * _ONES
        return word * 8 + np.bitwise_count(((left * _ONES | _HIGH) - upto) & _HIGH)


def _rearranged(texts: pa.Array, draws: list[np.ndarray], rate: int, spm_rate: int,
                marks: tuple[str, str, str]) -> pa.StructArray:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[bounds[0]:bounds[-1]]
    begin, end = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
    # One word more than the text fills, so that its end has a word too.
    padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
    padded[:len(data)] = data
    words = padded.view("<u8")
    lines, letters = Marked(line_ends(words)), Marked(character_starts(words))

    first = lines.rank(begin)
    unended = (end > begin) & (padded[end - 1] != 0x0A)
    n = lines.rank(end) - first + unended

    def after(count: np.ndarray) -> np.ndarray:
        """The byte after the first ``count`` lines of each text."""
        at = np.where(count == n, end, begin)
        inner = (count > 0) & (count < n)
        at[inner] = lines.select((first + count - 1)[inner]) + 1
        return at

    one, two = draws[0] % (n + 1), draws[1] % (n + 1)
    left, right = after(np.minimum(one, two)), after(np.maximum(one, two))
    marked = pc.match_substring(texts, marks[0])
    for mark in marks[1:]:
        marked = pc.or_(marked, pc.match_substring(texts, mark))
    plain = (begin == end) | marked.to_numpy(False) | (draws[2] % 100 >= rate)
    forms = np.where(plain, "plain", np.where(draws[3] % 100 < spm_rate, "spm", "psm"))

    p, s, m = (mark.encode() for mark in marks)
    out = []
    for form, a, b, c, d in zip(forms.tolist(), begin.tolist(), left.tolist(), right.tolist(), end.tolist()):
        if form == "plain":
            out.append(bytes(data[a:d]))
        elif form == "psm":
            out.append(b"".join((p, data[a:b], s, data[c:d], m, data[b:c])))
        else:
            out.append(b"".join((s, data[c:d], p, data[a:b], m, data[b:c])))
    at = letters.rank(left)
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(forms.tolist(), pa.string()),
         pa.array(at - letters.rank(begin), mask=plain), pa.array(letters.rank(right) - at, mask=plain),
         pa.array(out, pa.binary()).view(pa.string())], [c.split()[0] for c in RESULT.split(", ")])


def fill_in_middle(text: Column | str, key: Column | str, *, seed: int = SEED, rate: int = 100,
                   spm_rate: int = 50, marks: tuple[str, str, str] = MARKS) -> Column:
    """A struct (see ``RESULT``) with the rearranged text as ``output``.

    ``n`` counts the lines, the last one with or without its line feed. Of all
    texts, ``rate`` percent are rearranged, and ``spm_rate`` percent of these
    start with the suffix. The others are ``plain``: unchanged, without counts
    of characters. So are empty texts and texts that hold a mark already, which
    could not be restored. A null text is an empty one, a null key an empty
    key; rows with equal key and text get equal results.
    """
    text, key = (F.col(c) if isinstance(c, str) else c for c in (text, key))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]

    @F.arrow_udf(RESULT)
    def rearrange(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *drawn in batches:
            drawn = [d.to_numpy(False) for d in drawn]
            parts = [_rearranged(texts.slice(a, b - a), [d[a:b] for d in drawn], rate, spm_rate, marks)
                     for a, b in slices(texts, 8 << 20)]
            yield pa.concat_arrays(parts or [_rearranged(texts, drawn, rate, spm_rate, marks)])
    return rearrange(text, *draws)


def restore(example: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text, from the ``form`` and ``output`` of such a struct."""
    any_mark = "|".join(f"\\Q{m}\\E" for m in marks)
    parts = F.split(example["output"], any_mark, -1)
    return (F.when(example["form"] == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(example["form"] == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(example["output"]))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` rearranged, with digests of the result and of the text restored from it."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    made = docs.select("doc_id", fill_in_middle("text", "doc_id").alias("example"))
    example = F.col("example")
    return made.select("doc_id", "example.n", "example.form", "example.prefix_chars", "example.middle_chars",
                       F.sha2(example["output"], 256).alias("output_sha256"),
                       F.sha2(restore(example), 256).alias("restored_sha256"))
