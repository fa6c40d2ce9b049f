"""Byte-level BPE ids for whole columns of text, from a public tokenizer file.

Byte-level BPE never merges across the space that starts a word, so a text is
the concatenation of independent units: its first word, then each further word
with the one space before it. :class:`UnitEncoder` splits an Arrow column
into units, sends each *distinct* unit through the tokenizers library once,
and gathers the ids of all rows from that table. The ids are those of
``Tokenizer.encode`` over the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventide.llm.words import slices

BYTE_BPE_FILE = "byte_bpe_50k.json"
# A space that another whitespace character follows belongs to the run after
# it, so such texts are cut by the second pattern instead of at every space.
_SPACE_RUN = r" ([\s\x1c-\x1f\x0b\x{85}\x{A0}\p{Z}]|$)"
_UNIT_START = re.compile(r" (?=\S)")
_WORD_AND_MARKS = re.compile(r"( ?)([^\W\d_]+)([!-/:-@\[-`{-~]+)")
# Units kept between batches; the table is dropped and begun anew beyond it.
MAX_UNITS = 300_000


def tokenizer_file(path: str | None = None) -> str:
    """``path`` (a file, or a folder of tokenizer files), by default ``$TOKENIZER_DIR``."""
    path = path or os.environ["TOKENIZER_DIR"]
    return path if path.endswith(".json") else os.path.join(path, BYTE_BPE_FILE)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all ``i``, in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def _byte_letters() -> np.ndarray:
    """The letter (code point) that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for their own byte, the other bytes take
    the code points from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = np.zeros(256, np.uint32)
    letters[visible] = visible
    hidden = np.setdiff1d(np.arange(256), visible)
    letters[hidden] = 256 + np.arange(len(hidden))
    return letters


class UnitEncoder:
    """Encodes Arrow string columns by way of a table of distinct units.

    Subclasses say how one text is cut into units where plain spaces do not do
    (``runs`` finds such texts, ``cut`` cuts them; so are those that hold a
    string in ``whole``) and give the ids of units.
    ``lead`` stands before a text's first word. Null counts as the empty text.
    """

    runs = _SPACE_RUN
    whole: tuple[str, ...] = ()
    lead = ""

    def __init__(self):
        self._reset()

    def cut(self, text: str) -> list[str]:
        """The units of ``text``, without the ``lead`` or space that each begins with."""
        return _UNIT_START.split(text)

    def _ids_of(self, units: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _reset(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._starts = np.zeros(1 << 14, np.int64)
        self._lengths = np.zeros(1 << 14, np.int64)
        self._used = 0

    def _learn(self, units: list[str]) -> None:
        found = self._ids_of(units)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        first, used = len(self._known), self._used
        while used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while first + len(units) > len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
            self._lengths = np.concatenate([self._lengths, np.zeros_like(self._lengths)])
        self._ids[used:used + len(flat)] = flat
        self._starts[first:first + len(units)] = used + np.cumsum(lengths) - lengths
        self._lengths[first:first + len(units)] = lengths
        self._known.update(zip(units, range(first, first + len(units))))
        self._used = used + len(flat)

    def _rows_of(self, units: list[str]) -> np.ndarray:
        new = [u for u in dict.fromkeys(units) if u not in self._known]
        if new:
            self._learn(new)
        return np.fromiter(map(self._known.__getitem__, units), np.int64, len(units))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(offsets, ids)``: text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""
        offsets, ids = [np.zeros(1, np.int64)], [np.zeros(0, np.uint32)]
        for start, end in slices(texts):
            bounds, found = self._encode(texts.slice(start, end - start))
            offsets.append(offsets[-1][-1] + bounds[1:])
            ids.append(found)
        return np.concatenate(offsets), np.concatenate(ids)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > MAX_UNITS:
            self._reset()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts = pc.split_pattern(texts, " ")
        other = pc.match_substring_regex(texts, self.runs)
        for string in self.whole:
            other = pc.or_(other, pc.match_substring(texts, string))
        runs = np.flatnonzero(other.to_numpy(False))
        if len(runs):
            pieces, at = [], 0
            for i in map(int, runs):
                pieces += [parts.slice(at, i - at),
                           pa.array([self.cut(texts[i].as_py())], parts.type)]
                at = i + 1
            parts = pa.concat_arrays([*pieces, parts.slice(at)])
        bounds = parts.offsets.to_numpy().astype(np.int64)
        bounds = bounds - bounds[0]
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        codes = coded.indices.to_numpy(False)
        rows = self._rows_of([" " + w for w in words])[codes] if words else np.zeros(0, np.int64)
        firsts = [self.lead + words[c] for c in codes[bounds[:-1]]]
        rows[bounds[:-1]] = self._rows_of(firsts)
        lengths = self._lengths[rows]
        ids = self._ids[ranges(self._starts[rows], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ends[bounds], ids


class ColumnEncoder(UnitEncoder):
    """Byte-level BPE ids of whole texts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._tokenizer = Tokenizer.from_file(path)
        # A text that holds the string of a special token goes through the library whole.
        self.whole = tuple(t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self.vocabulary = self._tokenizer.get_vocab_size()

    def cut(self, text: str) -> list[str]:
        return [text] if any(t in text for t in self.whole) else super().cut(text)

    def _ids_of(self, units: list[str]) -> list[list[int]]:
        """Ids per unit. Letters, alone or before ASCII punctuation, are whole words to
        the tokenizer, so their bytes go straight to its merge model in half the time."""
        out: list[list[int]] = [[]] * len(units)
        words, owners, rest = [], [], []
        for i, unit in enumerate(units):
            if unit[1:].isalpha() and (unit[0] == " " or unit[0].isalpha()):
                words.append(unit)
                owners.append(i)
            elif (m := _WORD_AND_MARKS.fullmatch(unit)) and m[2].isalpha():
                words += (m[1] + m[2], m[3])
                owners += (i, i)
            else:
                rest.append(i)
        if words:
            joined = np.frombuffer("\n".join(words).encode(), np.uint8)
            spelled = self._letters[joined].tobytes().decode("utf-32-le")
            tokenize = self._model.tokenize
            for i, word in zip(owners, spelled.split(chr(self._letters[10]))):
                out[i] = out[i] + [t.id for t in tokenize(word)]
        encoded = self._tokenizer.encode_batch_fast([units[i] for i in rest],
                                                    add_special_tokens=False)
        for i, e in zip(rest, encoded):
            out[i] = e.ids
        return out


@lru_cache(maxsize=1)
def column_encoder(path: str) -> ColumnEncoder:
    """The encoder of this Python worker; the tasks it runs share the table of units."""
    return ColumnEncoder(path)
