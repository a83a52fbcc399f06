"""Hierarchical packing of documents into training sequences of several context sizes.

Every document goes to the tier of the smallest window that holds it; whole
windows of longer documents are cut off first. The longest windows are packed
first and their gaps filled from the shorter tiers, with whole documents where
they fit and a cut one to close the last gap. Sequences therefore end exactly at
a power of two, and sorted by length they fill training steps of equal size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farelens.llm.textblocks import text_blocks
from farelens.llm.tokens import TextEncoder

WINDOW = 2048
SMALLEST_TIER = 256
#: Tokens of all sequences that one training step takes together.
STEP_TOKENS = 8 * WINDOW
#: Tokens packed together; memory stays bounded however large a partition is.
CHUNK_TOKENS = 1 << 20
END_ID = 1

PIECE_FIELDS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    + [T.StructField("window", T.IntegerType()), T.StructField("step_id", T.LongType()), T.StructField("tokens", T.BinaryType())]
)

Piece = tuple[int, int, int]  # document, its first token, number of tokens


class _Tiers:
    """Waiting pieces by length; a bit set finds the longest that fits."""

    def __init__(self) -> None:
        self.waiting: dict[int, list[Piece]] = {}
        self.lengths = 0

    def add(self, piece: Piece) -> None:
        self.waiting.setdefault(piece[2], []).append(piece)
        self.lengths |= 1 << piece[2]

    def longest(self, room: int) -> Piece | None:
        """Take out the longest waiting piece of at most ``room`` tokens."""
        length = (self.lengths & ((2 << room) - 1)).bit_length() - 1
        if length < 1:
            return None
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << length
        return piece


def pack_lengths(lengths: np.ndarray) -> list[tuple[int, list[Piece]]]:
    """Sequences as (window, pieces) that hold every token once, longest windows first, without padding."""
    tiers, sequences = _Tiers(), []
    for document in range(len(lengths) - 1, -1, -1):
        whole, rest = divmod(int(lengths[document]), WINDOW)
        sequences += [(WINDOW, [(document, k * WINDOW, WINDOW)]) for k in range(whole)]
        if rest:
            tiers.add((document, whole * WINDOW, rest))
    while piece := tiers.longest(WINDOW):
        window = max(SMALLEST_TIER, 1 << (piece[2] - 1).bit_length())
        held, room = [piece], window - piece[2]
        while room and (piece := tiers.longest(room)):
            held.append(piece)
            room -= piece[2]
        if room and (piece := tiers.longest(WINDOW)):
            held.append((piece[0], piece[1], room))
            tiers.add((piece[0], piece[1] + room, piece[2] - room))
            room = 0
        if not room:
            sequences.append((window, held))
            continue
        # Nothing is left to fill the last window: its tokens end in ever shorter windows.
        size = window - room
        for bit in range(size.bit_length() - 1, -1, -1):
            part, room = [], size & (1 << bit)
            while room:
                document, start, length = held.pop(0)
                taken = min(room, length)
                part.append((document, start, taken))
                room -= taken
                if taken < length:
                    held.insert(0, (document, start + taken, length - taken))
            if part:
                sequences.append((1 << bit, part))
    return sorted(sequences, key=lambda s: -s[0])


def pack_documents(rows: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    ``tokenizer`` is a local path of a tokenizers JSON file, which the driver
    reads. A document's ids are closed by END_ID, so null and empty texts hold
    one id. Returns per piece: the key, ``start`` and ``length`` in the
    document, ``doc_tokens``, the sequence it lies in and its ``offset`` there,
    the sequence's ``window`` (its length, a power of two up to WINDOW), the
    ``step_id`` of the training step that takes it, and the ids as ``tokens``
    (little-endian unsigned 32-bit). Steps take STEP_TOKENS each, but for the
    last of a chunk. Repeated rows are packed as often as they occur. Nothing is
    shuffled; each task packs its own rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        sent = rows.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([rows.schema[key]] + PIECE_FIELDS.fields)

    def pack(keys: pa.Array, ids: np.ndarray, bounds: np.ndarray, first: int) -> tuple[pa.RecordBatch, int]:
        sequences = pack_lengths(np.diff(bounds))
        pieces, number, offsets, windows, steps, used = [], [], [], [], [], 0
        for i, (window, held) in enumerate(sequences):
            offset = 0
            for piece in held:
                pieces.append(piece)
                number.append(first + i)
                offsets.append(offset)
                windows.append(window)
                steps.append(first + used // STEP_TOKENS)
                offset += piece[2]
            used += window
        document, start, length = np.array(pieces, np.int64).reshape(-1, 3).T
        begin = bounds[document] + start
        tokens = [ids[b : b + n].astype("<u4").tobytes() for b, n in zip(begin, length)]
        columns = [start, length, np.diff(bounds)[document], np.array(number, np.int64), np.array(offsets, np.int64), np.array(windows, np.int32), np.array(steps, np.int64)]
        arrays = [keys.take(pa.array(document)), *map(pa.array, columns), pa.array(tokens, pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames()), first + len(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_id = _encoder(sent.value), TaskContext.get().partitionId() << 33
        keys, ids, lengths, held = [], [], [], 0
        for block in text_blocks(batches, text):
            found, bounds = encoder.encode(block.column(text))
            ids.append(np.insert(found, bounds[1:], END_ID))
            lengths.append(np.diff(bounds) + 1)
            keys.append(block.column(key))
            held += len(ids[-1])
            if held >= CHUNK_TOKENS:
                batch, next_id = pack(pa.concat_arrays(keys), np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(lengths))), next_id)
                yield batch
                keys, ids, lengths, held = [], [], [], 0
        if held:
            yield pack(pa.concat_arrays(keys), np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(lengths))), next_id)[0]

    return rows.select(key, text).mapInArrow(run, schema)


_encoders: dict[int, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    """The encoder of a Python worker, kept with its remembered words from task to task."""
    mark = hash(definition)
    if mark not in _encoders:
        _encoders.clear()
        _encoders[mark] = TextEncoder(definition)
    return _encoders[mark]
