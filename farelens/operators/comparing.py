"""Whole tables compared row for row, without sorting or joining them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TablesDiffer(RuntimeError):
    """Two tables that ought to be equal don't hold the same rows."""


def _exact(name: str, kind: str) -> list[Column]:
    """What tells a value from every other one; hashing alone skips nulls and takes -0.0 for 0.0."""
    value = F.col(f"`{name}`")
    parts = [value, value.isNull()]
    return [*parts, F.when(value == 0, value.cast("string"))] if kind in ("float", "double") else parts


def _digest(df: DataFrame) -> dict:
    """Rows, and sums of hashes over every column and over whole rows. The order of rows doesn't matter, repeats do."""
    columns = {name: _exact(name, kind) for name, kind in df.dtypes}
    whole = [part for parts in columns.values() for part in parts]
    sums = {name: F.xxhash64(*parts) for name, parts in columns.items()} | {"": F.xxhash64(*whole), " ": F.xxhash64(F.lit(1), *whole)}
    row = df.agg(F.count(F.lit(1)), *[F.sum(h.cast("decimal(20, 0)")) for h in sums.values()]).first()
    return dict(zip(["rows", *sums], row))


def require_same_rows(actual: DataFrame, expected: DataFrame, what: str) -> int:
    """Check that both tables have the same columns and the same rows, repeated ones as often. Returns the number of rows.

    One aggregation over each table; nulls, NaN, empty texts and signed zeros all
    count as values of their own. Raises TablesDiffer, which names the columns that differ.
    """
    if actual.dtypes != expected.dtypes:
        raise TablesDiffer(f"{what}: columns {actual.dtypes}, expected {expected.dtypes}")
    got, wanted = _digest(actual), _digest(expected)
    if got == wanted:
        return got["rows"]
    if got["rows"] != wanted["rows"]:
        raise TablesDiffer(f"{what}: {got['rows']} rows, expected {wanted['rows']}")
    changed = [name for name in actual.columns if got[name] != wanted[name]]
    raise TablesDiffer(f"{what}: values differ in {', '.join(changed) or 'how the columns go together'}")
