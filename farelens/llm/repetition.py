"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farelens.llm.textblocks import append_columns, hash_spans, mix, split_words, sums_by_text, window_hashes

#: Largest share of a text's word characters that may lie inside repeated n-grams, by n.
MAX_NGRAM_SHARE = {5: 0.40, 6: 0.38, 8: 0.35, 10: 0.32}
#: Largest share of a text's word characters that may lie in lines seen earlier in it.
MAX_LINE_SHARE = 0.30
MIN_WORDS = 20
#: Largest percentage of words inside repeated windows of REPEAT_WINDOW words.
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_OWNER_SALT = mix(np.arange(1, 4097, dtype=np.uint64))
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

REPETITION_FIELDS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("ngram_share", T.DoubleType()), T.StructField("line_share", T.DoubleType())]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
)


def _repeated(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which entries occur at least twice within their own text."""
    keys = mix(hashes + _OWNER_SALT[owners % len(_OWNER_SALT)] + owners.astype(np.uint64))
    # Only keys that share a slot of a table several times their number can be equal.
    bits = np.uint64(64 - max(10, int(len(keys)).bit_length() + 1))
    slots = (keys >> bits).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slots)[slots] > 1) if len(keys) else slots
    keys = keys[maybe]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(hashes), bool)
    found[maybe[order[1:]][same]] = True
    found[maybe[order[:-1]][same]] = True
    return found


def _covered(hashes: np.ndarray, first: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Which words lie inside a window of ``length`` words that its text holds twice or more."""
    windows, starts = window_hashes(hashes, first, length)
    starts = starts[_repeated(windows, owners[starts])]
    inside = np.zeros(len(hashes), bool)
    for step in range(length):
        inside[starts + step] = True
    return inside


def measure(texts: pa.Array) -> list[pa.Array]:
    """The columns of REPETITION_FIELDS for a block of texts."""
    words = split_words(texts)
    first, owners, hashes = words.first, words.owners(), words.hashes()
    heads = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])  # code points before each byte
    sizes = heads[words.end] - heads[words.begin]
    n_words, chars = words.counts, sums_by_text(sizes, first)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])[words.bounds]

    repeat_words = sums_by_text(_covered(hashes, first, owners, REPEAT_WINDOW).astype(np.int64), first)
    whole = np.maximum(chars, 1)
    worst, ngram_failed = np.zeros(len(chars)), np.zeros(len(chars), bool)
    for length, most in MAX_NGRAM_SHARE.items():
        share = sums_by_text(np.where(_covered(hashes, first, owners, length), sizes, 0), first) / whole
        worst = np.maximum(worst, share)
        ngram_failed |= share > most

    # Lines end at a line feed or with their text; those without a word don't count.
    breaks = np.unique(np.concatenate([words.bounds[1:], np.flatnonzero(words.data == 10) + 1]))
    ends = breaks.astype(np.int64)
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
    worded = np.searchsorted(words.begin, begins) < np.searchsorted(words.begin, ends)
    begins, ends = begins[worded], ends[worded]
    ends = ends - (words.data[ends - 1] == 10)
    line_of = np.searchsorted(words.bounds, begins, "right") - 1
    keys = mix(hash_spans(words.data, begins, ends) + mix(line_of.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    line_chars = sums_by_text(sizes, np.searchsorted(words.begin, np.append(begins, len(words.data))))
    dup_lines = np.bincount(line_of[again], minlength=len(chars))
    line_share = np.bincount(line_of[again], weights=line_chars[again], minlength=len(chars)) / whole

    failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
    kept = ~failed & ~ngram_failed & (line_share <= MAX_LINE_SHARE)
    counts = [n_words, chars, np.diff(symbols), dup_lines, repeat_words]
    return [pa.array(c.astype(np.int64)) for c in counts] + [pa.array(worst), pa.array(line_share), pa.array(failed), pa.array(kept)]


def repetition_rules(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with repetition measures and a verdict for every whole text.

    A text fails the base rule with fewer than MIN_WORDS words, or with over
    MAX_REPEAT_PERCENT of its words inside repeated windows. It is kept if it
    passes that rule and its characters inside repeated n-grams of several
    lengths and inside repeated lines stay within their limits. Null and empty
    texts have no words and fail. Repeated rows are judged alike; columns that
    carry an output's name are replaced.
    """
    return append_columns(rows, text, REPETITION_FIELDS, measure)
