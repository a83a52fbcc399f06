"""Token ids of whole texts under a SentencePiece model of the merge type, and back.

Such a model merges the best-scored pair of neighbours again and again. The same
pieces are found without merging whole texts: from left to right the longest piece
is taken that stays apart from the piece before it when both are merged afresh.
Where none fits, the last piece gives way to a shorter one and the place is marked,
so that no place is tried twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from farelens.llm.textblocks import append_columns, hash_spans, text_bytes

#: What stands for a space in pieces.
SPACE = "▁"
_SPACE_BYTES = np.frombuffer(SPACE.encode(), np.uint8)
#: Distinct words and pairs of pieces remembered by a Python worker before it starts afresh.
MAX_WORDS, MAX_PAIRS = 2_000_000, 300_000
_NONE = (1 << 31) - 1


class PieceEncoder:
    """Encodes texts with the model that ``definition`` (its file's bytes) describes."""

    def __init__(self, definition: bytes):
        model = ModelProto.FromString(definition)
        kinds = ModelProto.SentencePiece
        special = {p.type for p in model.pieces} - {kinds.NORMAL, kinds.CONTROL, kinds.UNKNOWN, kinds.BYTE}
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback or special:
            raise ValueError("the model must be of the merge type, spell unknown characters as bytes and define no other pieces")
        self.processor = SentencePieceProcessor(model_proto=definition)
        self.pieces = {i: p.piece for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        if any(c not in self.scores for piece in self.scores for c in piece) or any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("pieces must consist of characters that are pieces, and hold spaces at their beginning only")
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        numbers = {piece: i for i, piece in self.pieces.items()}
        self.shorter = {i: next((numbers[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in numbers), None) for i, p in self.pieces.items()}
        self.sizes = {i: len(p) for i, p in self.pieces.items()}
        self.backwards = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.backwards.add_word(piece[::-1], i)
        self.backwards.make_automaton()
        self.apart: dict[int, bool] = {}
        self._forget()

    def merge(self, text: str) -> list[str]:
        """Merge the neighbours that make the best piece, the first of equals, until none make one."""
        parts = list(text)
        while True:
            pairs = [(self.scores[pair], -i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                return parts
            at = -max(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, last: int, piece: int) -> bool:
        """Whether merging leaves ``piece`` whole, and apart from the piece before it (``_NONE`` at the beginning)."""
        parts = [self.pieces[p] for p in (last, piece) if p != _NONE]
        return self.merge("".join(parts)) == parts

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text in which no space follows another character."""
        longest: list[int | None] = [None] * len(word)
        start = -1
        for end, piece in self.backwards.iter(word[::-1]):  # for each end, the longest piece comes first
            if end != start:
                longest[-1 - end] = piece
                start = end
        if None not in longest:
            return self._known_stretch(longest)
        # Unknown characters merge with nothing, so each stretch between them stands alone.
        ids: list[int] = []
        at = 0
        while at < len(word):
            if longest[at] is None:
                ids += [self.bytes[b] for b in word[at].encode()]
                at += 1
            else:
                stop = next((i for i in range(at, len(word)) if longest[i] is None), len(word))
                ids += self._known_stretch(longest[at:stop])
                at = stop
        return ids

    def _known_stretch(self, longest: list[int]) -> list[int]:
        """Ids of a text of known characters, given the longest piece that begins at each."""
        sizes, shorter, apart, stop = self.sizes, self.shorter, self.apart, len(longest)
        taken = [_NONE]
        failed = bytearray((stop >> 3) + 1)
        at, piece = 0, longest[0]
        while at < stop:
            last = taken[-1]
            while piece is not None:
                end = at + sizes[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    pair = last << 32 | piece
                    fits = apart.get(pair)
                    if fits is None:
                        if len(apart) >= MAX_PAIRS:
                            apart.clear()
                        fits = apart[pair] = self._fits(last, piece)
                    if fits:
                        break
                piece = shorter[piece]
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= sizes[piece]
            else:
                taken.append(piece)
                at = end
                if at < stop:
                    piece = longest[at]
        return taken[1:]

    def _forget(self) -> None:
        """Known words: their hashes in order, each one's number, and by number where its ids start."""
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _remember(self, keys: np.ndarray, words: Iterator[str]) -> None:
        found = [self.encode_word(word) for word in words]
        spots = np.searchsorted(self.keys, keys)
        self.numbers = np.insert(self.numbers, spots, len(self.keys) + np.arange(len(keys)))
        self.keys = np.insert(self.keys, spots, keys)
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum([len(ids) for ids in found], dtype=np.int64))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids; null texts are empty. Each distinct word is encoded once."""
        ready = [self.processor.normalize(t) if t else "" for t in texts.to_pylist()]
        data, bounds = text_bytes(pa.array(ready, pa.large_string()))
        spaces = np.zeros(len(data) + 3, bool)  # where a space begins, three places late
        if len(data) > 2:
            spaces[3:-2] = (data[:-2] == _SPACE_BYTES[0]) & (data[1:-1] == _SPACE_BYTES[1]) & (data[2:] == _SPACE_BYTES[2])
        begins = spaces[3:] & ~spaces[: len(data)]
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        begin = np.flatnonzero(begins)
        end = np.append(begin[1:], len(data))
        keys, place, index = np.unique(hash_spans(data, begin, end), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > MAX_WORDS:
            self._forget()
        spots = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[spots] != keys) if len(self.keys) else np.arange(len(keys))
        raw = data.tobytes()
        self._remember(keys[new], (raw[begin[i] : end[i]].decode() for i in place[new]))
        words, starts = self.numbers[np.searchsorted(self.keys, keys)][index], self.starts
        sizes = starts[words + 1] - starts[words]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        spots = np.arange(offsets[-1]) + np.repeat(starts[words] - offsets[:-1], sizes)
        return pa.ListArray.from_arrays(pa.array(offsets[np.searchsorted(begin, bounds)], pa.int32()), pa.array(self.ids[spots]))


@lru_cache(1)
def _encoder(definition: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that its words stay known."""
    return PieceEncoder(definition)


def _decoded(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    texts = (processor.decode(each.values.to_numpy().tolist()) if each.is_valid and len(each) else "" for each in ids)
    return pa.array(texts, pa.string())


def encode_pieces(rows: DataFrame, definition: bytes, text: str = "text", with_decoded: bool = False) -> DataFrame:
    """``rows`` with ``ids``, the token ids of each whole text; null and empty texts have none.

    ``with_decoded`` also adds ``decoded``, the text that these ids stand for.
    """
    sent = rows.sparkSession.sparkContext.broadcast(definition)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(sent.value)
        ids = encoder.encode(texts)
        return [ids, _decoded(encoder.processor, ids)] if with_decoded else [ids]

    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return append_columns(rows, text, T.StructType(added if with_decoded else added[:1]), compute)


def decode_pieces(rows: DataFrame, definition: bytes) -> DataFrame:
    """``rows`` with ``decoded``, the text that each row's ``ids`` stand for; null ids give an empty one."""
    sent = rows.sparkSession.sparkContext.broadcast(definition)
    kept = rows.select(*[f"`{c}`" for c in rows.columns if c.lower() != "decoded"])
    schema = T.StructType(kept.schema.fields + [T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=sent.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(processor, batch.column("ids"))], names=schema.fieldNames())

    return kept.mapInArrow(run, schema)
