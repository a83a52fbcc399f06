"""Seeded splits, samples and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.draws import key_uniform, row_uniform, stored_row_uniform
from farelens.session import shared_dir


def _draw(seed: int, key: str | None, stored: bool):
    if key:
        return key_uniform(seed, key)
    return stored_row_uniform(seed) if stored else row_uniform(seed)


def assign_sides(df: DataFrame, weights: dict[str, float], seed: int,
                 key: str | None = None, side_column: str = "side", stored: bool = False) -> DataFrame:
    """Add a column naming each row's side of a weighted random split.

    Sides take consecutive ranges of one uniform draw per row, so every row
    lands on exactly one side. With ``key`` the draw hashes the key; with
    ``stored`` (a DataFrame read from files) it hashes each stored row's
    address. Either way it does not depend on partitioning. Otherwise the
    draw comes from Spark's per-partition generator.
    """
    total = float(sum(weights.values()))
    u = _draw(seed, key, stored)
    df = df.withColumn("_u", u)
    expr = None
    upper = 0.0
    names = list(weights)
    for i, name in enumerate(names):
        upper += weights[name] / total
        if i == len(names) - 1:
            expr = expr.otherwise(F.lit(name)) if expr is not None else F.lit(name)
        else:
            cond = F.col("_u") < F.lit(upper)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(side_column, expr).drop("_u")


def random_split(df: DataFrame, weights: dict[str, float], seed: int,
                 key: str | None = None, stored: bool = False) -> dict[str, DataFrame]:
    """Split into disjoint named sides that stay fixed however often they are read.

    Keyed and stored-row draws are pure functions of the data. A draw from
    Spark's generator is pinned by a reliable checkpoint instead, so neither
    recomputation after a lost executor nor a different split of the input
    files can move a row to the other side.
    """
    sided = assign_sides(df, weights, seed, key=key, side_column="_side", stored=stored)
    if key is None and not stored:
        shared_dir(df.sparkSession)  # makes sure the checkpoint folder is set
        sided = sided.checkpoint(eager=True)
    return {name: sided.filter(F.col("_side") == name).drop("_side") for name in weights}


def sample_fraction(df: DataFrame, fraction: float, seed: int, stored: bool = False) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``stored`` (a DataFrame read from files) the draw hashes each stored
    row's address, so the sample is the same on every read; otherwise it is
    Spark's Bernoulli sampler.
    """
    if stored:
        return df.filter(stored_row_uniform(seed) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def preview_rows(df: DataFrame, n: int = 6) -> DataFrame:
    """Up to ``n`` rows, in no set order, for a quick look."""
    return df.limit(n)
