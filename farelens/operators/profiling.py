"""Profiles of trip tables: describes, summaries, level counts, correlations.

Every profile is a grouped aggregate computed partially on each executor,
then reshaped to one row per (group, column) on the handful of result rows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.ranking import exact_quantiles, prefix_sums

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _valid_sql(types: dict[str, str], name: str) -> str:
    """SQL for the value as a double when neither null nor NaN, else null."""
    dtype = types[name]
    col = f"CAST({_q(name)} AS DOUBLE)"
    if dtype in ("double", "float"):
        return f"CASE WHEN NOT isnan({_q(name)}) THEN {col} END"
    return col


def _long(wide: DataFrame, group_cols: list[str], structs: list[str]) -> DataFrame:
    """One row per struct: reshape a one-row-per-group aggregate to long form.

    Expressions are given as SQL text so that wide tables cost one call per
    expression on the driver rather than one per operator.
    """
    return wide.select(*[F.col(c) for c in group_cols],
                       F.expr(f"inline(array({', '.join(structs)}))"))


def describe_columns(df: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """Per group and column: n, mean, sample stddev, min and max as doubles.

    Values that are null or NaN are left out; stddev is null below two
    values and every statistic is null when there are none.
    """
    types = dict(df.dtypes)
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = _valid_sql(types, c)
        aggs += [f"count({v}) AS _n{i}", f"avg({v}) AS _mean{i}", f"stddev_samp({v}) AS _sd{i}",
                 f"min({v}) AS _min{i}", f"max({v}) AS _max{i}"]
        structs.append(f"struct({_lit(c)} AS column_name, _n{i} AS n, _mean{i} AS mean, _sd{i} AS stddev, "
                       f"_min{i} AS min, _max{i} AS max)")
    wide = df.groupBy(*group_cols).agg(*[F.expr(a) for a in aggs])
    return _long(wide, group_cols, structs)


def long_values(df: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """One row per (group, column_name, value) for values neither null nor NaN."""
    types = dict(df.dtypes)
    structs = [f"struct({_lit(c)} AS column_name, {_valid_sql(types, c)} AS value)" for c in columns]
    return _long(df, group_cols, structs).filter(F.col("value").isNotNull())


def numeric_summary(df: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """Exact min, quartiles, mean, max, n and missing count per group and column.

    Quartiles interpolate linearly at position 1 + (n - 1)p of the sorted
    values, computed by distributed ranking rather than one task per group.
    The per-group statistics are computed first (a few rows per group); their
    counts size the ranking's buckets.
    """
    types = dict(df.dtypes)
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = _valid_sql(types, c)
        aggs += [f"count({v}) AS _n{i}", f"avg({v}) AS _mean{i}", f"min({v}) AS _min{i}",
                 f"max({v}) AS _max{i}", f"count_if(({v}) IS NULL) AS _miss{i}",
                 f"approx_count_distinct({v}) AS _d{i}"]
        structs.append(f"struct({_lit(c)} AS column_name, _n{i} AS n, _min{i} AS min, _mean{i} AS mean, "
                       f"_max{i} AS max, _miss{i} AS missing, _d{i} AS _distinct)")
    wide = df.groupBy(*group_cols).agg(*[F.expr(a) for a in aggs])
    long_stats = _long(wide, group_cols, structs)
    stats = long_stats.collect()
    # distinct values bound the ranking's work; the sketch errs by a few percent
    largest = int(1.1 * max([r["_distinct"] for r in stats], default=0))
    base = df.sparkSession.createDataFrame(stats, long_stats.schema).drop("_distinct")
    keys = [*group_cols, "column_name"]
    quart = exact_quantiles(long_values(df, group_cols, columns), keys, "value", QUARTILES,
                            max_values=largest).drop("n")
    return base.join(quart, keys, "left")


def approx_quartiles(df: DataFrame, group_cols: list[str], columns: list[str],
                     accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate quartiles per group and column, from a
    mergeable sketch; rank error is about n / ``accuracy``."""
    types = dict(df.dtypes)
    probs = ", ".join(str(p) for p in QUARTILES.values())
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = _valid_sql(types, c)
        aggs += [f"count({v}) AS _n{i}", f"percentile_approx({v}, array({probs}), {accuracy}) AS _q{i}"]
        structs.append(f"struct({_lit(c)} AS column_name, _n{i} AS n, _q{i}[0] AS q1, _q{i}[1] AS median, "
                       f"_q{i}[2] AS q3)")
    wide = df.groupBy(*group_cols).agg(*[F.expr(a) for a in aggs])
    return _long(wide, group_cols, structs)


def level_counts(df: DataFrame, group_cols: list[str], level: str, share_of: list[str] | None = None) -> DataFrame:
    """Rows per level (null its own level), and each level's share of its
    group's rows (``share_of`` defaults to ``group_cols``)."""
    share_of = group_cols if share_of is None else share_of
    counts = df.groupBy(*group_cols, level).agg(F.count(F.lit(1)).alias("n"))
    window = Window.partitionBy(*share_of) if share_of else Window.partitionBy(F.lit(0))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(window))


def correlation_matrix(df: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` per group.

    Null when either column is constant or fewer than two rows exist; the
    diagonal is exactly 1 otherwise, and corr(a, b) equals corr(b, a).
    """
    pairs = list(combinations_with_replacement(columns, 2))
    aggs = [f"covar_samp(CAST({_q(a)} AS DOUBLE), CAST({_q(b)} AS DOUBLE)) AS _c{i}"
            for i, (a, b) in enumerate(pairs)]
    wide = df.groupBy(*group_cols).agg(*[F.expr(a) for a in aggs])
    var = {a: f"_c{pairs.index((a, a))}" for a in columns}
    structs = []
    for a in columns:
        for b in columns:
            if a == b:
                corr = f"CASE WHEN {var[a]} > 0 THEN 1.0D END"
            else:
                i = pairs.index((a, b)) if (a, b) in pairs else pairs.index((b, a))
                corr = f"CASE WHEN {var[a]} * {var[b]} > 0 THEN _c{i} / sqrt({var[a]} * {var[b]}) END"
            structs.append(f"struct({_lit(a)} AS col_a, {_lit(b)} AS col_b, CAST({corr} AS DOUBLE) AS corr)")
    return _long(wide, group_cols, structs)


def rank_correlations(df: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """Rank correlation of every ordered pair of ``columns`` per group; equal values share their mean rank.

    Values must be neither null nor NaN. Rows are folded into one per distinct
    combination, and ranks come from the distributed ranking, one row per distinct value.
    """
    folded = df.groupBy(*group_cols, *[F.col(c).cast("double").alias(c) for c in columns]).agg(F.count(F.lit(1)).alias("_n"))
    sizes = folded.groupBy(*group_cols).agg(F.sum("_n").alias("_size"))
    ranked = folded.join(sizes, group_cols)
    for c in columns:
        values = folded.groupBy(*group_cols, c).agg(F.sum("_n").alias("_ties"))
        below = prefix_sums(values, group_cols, c, ["_ties"])
        ranks = below.select(*group_cols, c, (F.col("_ties_below") + (F.col("_ties") + 1) / 2).alias(f"_rank_{c}"))
        ranked = ranked.join(ranks, [*group_cols, c])
    apart = {c: F.col(f"_rank_{c}") - (F.col("_size") + 1) / 2 for c in columns}  # ranks average half their number
    pairs = list(combinations_with_replacement(columns, 2))
    wide = ranked.groupBy(*group_cols).agg(*[F.sum(F.col("_n") * apart[a] * apart[b]).alias(f"_c{i}") for i, (a, b) in enumerate(pairs)])
    structs = []
    for a in columns:
        for b in columns:
            own = [f"_c{pairs.index((c, c))}" for c in (a, b)]
            both = f"_c{pairs.index((a, b) if (a, b) in pairs else (b, a))}"
            corr = "1.0D" if a == b else f"{both} / sqrt({own[0]}) / sqrt({own[1]})"
            structs.append(f"struct({_lit(a)} AS col_a, {_lit(b)} AS col_b, CASE WHEN {own[0]} > 0 AND {own[1]} > 0 THEN {corr} END AS rank_corr)")
    return _long(wide, group_cols, structs)


def scatter_density(df: DataFrame, group_cols: list[str], x: str, y: str, width: float | None = None) -> DataFrame:
    """Rows per distinct (x, y) point: the data behind a scatter plot.

    With a ``width``, ``y`` is replaced by the lower end of its band of that
    width, so that the result stops growing once every band has rows.
    """
    value = F.col(y) if width is None else F.floor(F.col(y) / width) * F.lit(float(width))
    return df.groupBy(*group_cols, x, value.alias(y)).agg(F.count(F.lit(1)).alias("n"))


_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def describe_table(df: DataFrame) -> DataFrame:
    """Per column: count, mean, sample stddev, min and max, typed.

    Numeric columns get numeric statistics; other columns get their count
    and text min and max. One aggregation over the table.
    """
    types = dict(df.dtypes)
    aggs, structs = [], []
    for i, (name, dtype) in enumerate(df.dtypes):
        if dtype in _NUMERIC or dtype.startswith("decimal"):
            v = _valid_sql(types, name)
            aggs += [f"count({v}) AS _n{i}", f"avg({v}) AS _mean{i}", f"stddev_samp({v}) AS _sd{i}",
                     f"min({v}) AS _min{i}", f"max({v}) AS _max{i}"]
            stats = (f"_mean{i} AS mean, _sd{i} AS stddev, _min{i} AS min, _max{i} AS max, "
                     "CAST(NULL AS STRING) AS min_text, CAST(NULL AS STRING) AS max_text")
        else:
            aggs += [f"count({_q(name)}) AS _n{i}", f"CAST(min({_q(name)}) AS STRING) AS _tmin{i}",
                     f"CAST(max({_q(name)}) AS STRING) AS _tmax{i}"]
            stats = ("CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, "
                     "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, "
                     f"_tmin{i} AS min_text, _tmax{i} AS max_text")
        structs.append(f"struct({_lit(name)} AS column_name, _n{i} AS n, {stats})")
    return _long(df.agg(*[F.expr(a) for a in aggs]), [], structs)
