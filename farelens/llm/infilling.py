"""Fill-in-the-middle training texts: a text's middle is moved to its end, so that a model learns to fill gaps.

One match of a repeated unit keeps the end of every repetition. Their number is the
text's length in units, and two of them are the places to cut at.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.textblocks import text_blocks

#: Marks before the text's beginning, its end and its middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = regex.compile("<[PSM]>")
#: Of 100 texts, those left as they are, and of 100 others those that start with their end.
PLAIN_PERCENT, END_FIRST_PERCENT = 10, 20
_FIELDS = "key {}, n long, form string, prefix_chars long, middle_chars long, output string"


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(text: str, draws: tuple[int, int, int, int], unit: regex.Pattern) -> tuple[int, str, int | None, int | None, str]:
    """Units of the text, its form, the characters before the middle and in it, and the rearranged text.

    ``unit`` matches a repeated group. A text that it doesn't cover from end to end counts as one unit.
    """
    found = unit.fullmatch(text)
    ends = found.ends(1) if found else [len(text)]
    n = len(ends)
    if n == 0 or draws[2] % 100 >= 100 - PLAIN_PERCENT or _MARK.search(text):
        return n, "plain", None, None, text
    start, stop = (ends[cut - 1] if cut else 0 for cut in sorted(draw % (n + 1) for draw in draws[:2]))
    before, middle, after = text[:start], text[start:stop], text[stop:]
    if draws[3] % 100 < END_FIRST_PERCENT:
        return n, "spm", start, stop - start, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return n, "psm", start, stop - start, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def fill_in_middle(rows: DataFrame, key: str = "doc_id", text: str = "text", unit: str = ".", seed: int = 1) -> DataFrame:
    """Per row: its key, ``n`` units of text, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``unit`` is a pattern that texts consist of: any character unless given, ``\\X``
    cuts between letters with their accents. Rows with equal keys are cut by equal
    draws, and null keys count as empty ones. Null and empty texts, those that hold a
    mark and a tenth of the others stay as they are (``form`` is plain, both counts
    are null). Other columns aren't read. A match takes about 100 bytes for each unit
    of the text at hand.
    """
    units = regex.compile(f"({unit})*", regex.DOTALL)
    given = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), *[d.alias(f"draw{i}") for i, d in enumerate(_draws(F.col(key), seed))])
    fields = _FIELDS.format(given.schema["key"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            draws = zip(*[block.column(f"draw{i}").to_pylist() for i in range(4)])
            made = [rearrange(t or "", d, units) for t, d in zip(block.column("text").to_pylist(), draws)]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*made), kinds)]
            yield pa.RecordBatch.from_arrays([block.column("key"), *columns], names=["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    return given.mapInArrow(run, fields).withColumnRenamed("key", key)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, _MARK.pattern, 4)  # the first part, before the first mark, is empty
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)
