"""Token ids of whole texts, encoding each distinct word piece once.

Most of a tokenizer's time goes into words it has met before. Texts are cut at
places where the tokenizer's own rules always end a token, the distinct pieces
are encoded once per Python worker, and the ids are put together by lookup.
This fits tokenizers that lower-case, drop white space and split words from
digits and punctuation; ``TextEncoder`` refuses others.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from farelens.llm.textblocks import LOWER_ASCII, hash_spans, text_bytes

#: Distinct pieces remembered by a Python worker before it starts afresh.
MAX_REMEMBERED = 400_000

# Classes of bytes: 0 white space, 1 ASCII letter, 2 digit, 3 ASCII punctuation,
# 4 everything whose neighbours matter (apostrophes, control and other characters).
_CLASS = np.full(256, 4, np.uint8)
for _byte in range(33, 127):
    _CLASS[_byte] = 1 if chr(_byte).isalpha() else 2 if chr(_byte).isdigit() else 3
_CLASS[ord("'")] = 4
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
# Whether a piece starts between a byte of the row's class and one of the column's.
_CUT = np.array([[0, 1, 1, 1, 1], [0, 0, 1, 1, 0], [0, 1, 1, 1, 0], [0, 1, 1, 0, 0], [0, 0, 0, 0, 0]], bool)


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class TextEncoder:
    """Encodes Arrow text columns with the tokenizer that ``definition`` (its JSON) describes."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        rules = json.dumps([parts["normalizer"], parts["pre_tokenizer"]])
        if "Lowercase" not in rules or "Removed" not in rules or parts["model"].get("end_of_word_suffix") is None:
            raise ValueError("the tokenizer must lower-case texts, drop white space and mark word ends")
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        """Known pieces: their hashes in order, each one's number, and by number where its ids start.

        Plain arrays hold them in a fraction of the memory that a dictionary takes.
        """
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_piece(self, piece: str) -> list[int]:
        if piece.isalpha() and piece.islower() and unicodedata.is_normalized("NFC", piece):
            return [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _remember(self, keys: np.ndarray, pieces: Iterator[str]) -> None:
        found = [self._encode_piece(piece) for piece in pieces]
        spots = np.searchsorted(self.keys, keys)
        self.numbers = np.insert(self.numbers, spots, len(self.keys) + np.arange(len(keys)))
        self.keys = np.insert(self.keys, spots, keys)
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum([len(ids) for ids in found], dtype=np.int64))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (one more entry ends the last)."""
        data, bounds = text_bytes(texts, LOWER_ASCII)
        kinds = _CLASS[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = _CUT[kinds[:-1], kinds[1:]]
        begins[bounds] = True
        begins = begins[:-1] & (kinds > 0)
        begin = np.flatnonzero(begins)
        stops = begins | (kinds == 0)
        stops[bounds[:-1][bounds[:-1] < len(data)]] = True
        stop = np.append(np.flatnonzero(stops), len(data))
        end = stop[np.searchsorted(stop, begin, "right")]
        keys, place, index = np.unique(hash_spans(data, begin, end), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > MAX_REMEMBERED:
            self._forget()
        spots = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[spots] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw = data.tobytes()
            self._remember(keys[new], (raw[begin[i] : end[i]].decode("utf-8", "replace") for i in place[new]))
        pieces = self.numbers[np.searchsorted(self.keys, keys)][index]
        sizes = self.starts[pieces + 1] - self.starts[pieces]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        spots = np.arange(offsets[-1]) + np.repeat(self.starts[pieces] - offsets[:-1], sizes)
        return self._with_special(texts, self.ids[spots], offsets[np.searchsorted(begin, bounds)])

    def _with_special(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that hold a special token's string afresh, as such a string is one token wherever it stands."""
        marked = np.zeros(len(texts), bool)
        for content in self.special:
            marked |= pc.fill_null(pc.match_substring(texts, content), False).to_numpy(zero_copy_only=False)
        if not marked.any():
            return ids, bounds
        own = np.split(ids, bounds[1:-1])
        for i in np.flatnonzero(marked):
            own[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(own), np.concatenate([[0], np.cumsum([len(o) for o in own])])
