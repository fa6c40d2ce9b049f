"""Words of Arrow text columns as 64-bit hashes, computed once per distinct word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, limit: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of runs of rows with about ``limit`` bytes of text each, to bound memory."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(False).astype(np.int64)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    bounds = [0, *cuts.tolist(), len(texts)]
    return ((a, b) for a, b in zip(bounds, bounds[1:]) if b > a)


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(False).astype(object), categorize=False)


def hashed_words(texts: pa.Array, stems: tuple[int, ...] = ()
                 ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """``(bounds, words, stems)``: text ``i`` has ``words[bounds[i]:bounds[i + 1]]``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. With
    ``stems``, punctuation and case are ignored, and each further array holds
    the hashes of the words' first letters. Null texts have no words.
    """
    # Arrow's ascii_lower misplaces the offsets of a slice, so the rows are copied first.
    texts = pc.fill_null(texts.cast(pa.large_string()), "").take(pa.array(np.arange(len(texts))))
    if stems:
        texts = pc.utf8_lower(texts)
    else:
        texts = pc.ascii_lower(texts)
    parts = pc.ascii_split_whitespace(texts)
    offsets = parts.offsets.to_numpy().astype(np.int64)
    coded = parts.flatten().dictionary_encode()
    distinct, codes = coded.dictionary, coded.indices.to_numpy(False)
    if stems:
        distinct = pc.utf8_trim(distinct, characters=_MARKS)
    # Leading and trailing white space leaves empty parts; words of marks alone count as none.
    real = pc.greater(pc.binary_length(distinct), 0).to_numpy(False)[codes]
    bounds = np.concatenate([[0], np.cumsum(real)])[offsets - offsets[0]]
    codes = codes[real]
    hashes = _hashes(distinct)[codes] if len(codes) else np.zeros(0, np.uint64)
    heads = []
    for n in stems:
        cut = _hashes(pc.utf8_slice_codeunits(distinct, 0, n)) if len(codes) else hashes
        heads.append(mix64(cut + np.uint64(n))[codes] if len(codes) else hashes)
    return bounds, hashes, heads


def whole_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``(bounds, words)``: text ``i`` has ``words[bounds[i]:bounds[i + 1]]``, unchanged.

    Words are runs of anything but ASCII white space. Null texts have none.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    offsets = parts.offsets.to_numpy()
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    bounds = np.concatenate([[0], np.cumsum(real.to_numpy(False))])[offsets - offsets[0]]
    return bounds, words.filter(real)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, taken once for each distinct one."""
    coded = words.dictionary_encode()
    return _hashes(coded.dictionary)[coded.indices.to_numpy(False)] if len(words) else np.zeros(0, np.uint64)


def joined_words(bounds: np.ndarray, words: pa.Array, keep: np.ndarray) -> pa.Array:
    """The words of each text for which ``keep`` is true, joined by one space."""
    ends = np.concatenate([[0], np.cumsum(keep)])[bounds]
    kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(keep, pa.bool_())))
    return pc.binary_join(kept, " ")


_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’¿¡…–—"
