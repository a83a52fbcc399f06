"""Seeded uniform draws for splitting and sampling.

``stored_row_uniform`` hashes the address of each stored row (its file and
its index within the file, which parquet scans expose as metadata). It draws
independently per stored row, repeated rows included, yet is a pure function
of the seed and the data: the same under any split planning, any number of
executors and any recomputation, so both sides of a split can be read many
times without pinning them first. ``key_uniform`` does the same for tables
with a key column, and ``trip_uniform`` draws by what a trip holds, so that
rewritten or renamed files change nothing. ``row_uniform`` is Spark's per-partition generator, for
DataFrames that are neither keyed nor straight from files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def row_uniform(seed: int) -> Column:
    """A uniform [0, 1) draw per row from Spark's seeded generator."""
    return F.rand(seed)


def stored_row_uniform(seed: int) -> Column:
    """A uniform [0, 1) value from a hash of the seed and the row's file and
    index within that file. Valid on DataFrames read from files."""
    digest = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return F.pmod(digest, F.lit(_MANTISSA)) / F.lit(float(_MANTISSA))


def key_uniform(seed: int, key: Column | str) -> Column:
    """A uniform [0, 1) value from the md5 of ``'<seed>:<key>'``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def trip_uniform(seed: int, pickup: str, dropoff: str) -> Column:
    """A uniform [0, 1) value from the seed and a trip's times to the microsecond. Copies of a trip draw alike."""
    times = [F.unix_micros(F.col(f"`{c}`")).cast("string") for c in (pickup, dropoff)]
    return key_uniform(seed, F.concat_ws(":", *times))
