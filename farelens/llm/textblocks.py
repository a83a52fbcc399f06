"""Words of Arrow text columns as NumPy arrays, a few bytes of work per byte of text.

Texts are read as UTF-8 bytes. A word is a run of bytes outside space, tab and
the line breaks 0x0A to 0x0D. Word and line hashes depend on content alone, so
equal words hash alike in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes handled at a time; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte table that lower-cases A to Z and leaves everything else.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
#: Byte table that keeps letters and digits and turns other ASCII characters into spaces.
LETTERS_ONLY = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, 4 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_bytes(texts: pa.Array, table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text starts (one more entry ends the last).

    Null texts are empty. ``table`` replaces each byte by the one it holds for it.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    raw = raw[bounds[0] : bounds[-1]]
    return (raw if table is None else table[raw]), bounds - bounds[0]


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal content."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_table(_BASE, len(data)), out=total[1:])
    spans = (total[end] - total[begin]) * _power_table(_BASE_INVERSE, len(data) + 1)[begin]
    return mix(spans + (end - begin).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts: spans into ``data``; text i holds words first[i] to first[i + 1]."""

    data: np.ndarray
    bounds: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.begin, self.end)


def split_words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    data, bounds = text_bytes(texts, table)
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(data), bool)
    before[1:] = solid[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = solid[1:]
    begin = np.flatnonzero(solid & (~before | edge[:-1]))
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(data, bounds, begin, end, np.searchsorted(begin, bounds))


def window_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``length``-word windows that lie within one text, and the word each starts at."""
    spots = max(0, len(hashes) - length + 1)
    ends = np.repeat(first[1:], np.diff(first))[:spots]
    starts = np.flatnonzero(np.arange(spots) + length <= ends)
    combined = hashes[:spots].copy()
    for step in range(1, length):
        combined *= np.uint64(0xD6E8FEB86659FD93)
        combined += hashes[step : spots + step]
    return mix(combined[starts]), starts


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of per-word values for each text; 0 for texts without words."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into row ranges of about ``size`` text bytes; no row is cut or dropped.

    After each batch Arrow gives back the memory that it keeps for reuse, which would pile up in long-lived workers.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def append_columns(
    rows: DataFrame, text: str, added: T.StructType, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``rows`` with columns computed from whole texts, block by block, without a shuffle.

    Input columns that carry the name of an added one are replaced.
    """
    names = set(added.fieldNames())
    texts = rows.select(*[f"`{c}`" for c in rows.columns if c not in names or c == text])
    carried = [c for c in texts.columns if c not in names]
    schema = T.StructType([texts.schema[c] for c in carried] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            columns = [block.column(c) for c in carried] + compute(block.column(text))
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return texts.mapInArrow(run, schema)
