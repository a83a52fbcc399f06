"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.session import shared_dir

#: Links that one task goes through by itself; more of them are worked on by all tasks, round by round.
MAX_IN_ONE_TASK = 250_000


def _in_one_task(links: DataFrame) -> DataFrame:
    """Components of a number of links known to be small."""

    def keys(column: pa.Array) -> list:
        values = column.to_pylist()
        return [tuple(v.values()) for v in values] if pa.types.is_struct(column.type) else values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower: dict = {}

        def lowest(node):
            while (next_one := lower.setdefault(node, node)) != node:
                lower[node] = node = lower[next_one]
            return node

        kind = None
        for batch in batches:
            kind = batch.column("a").type
            for a, b in zip(keys(batch.column("a")), keys(batch.column("b"))):
                a, b = lowest(a), lowest(b)
                lower[max(a, b)] = min(a, b)
        if lower:
            columns = [list(lower), [lowest(node) for node in lower]]
            if pa.types.is_struct(kind):
                names = [kind.field(i).name for i in range(kind.num_fields)]
                columns = [[dict(zip(names, node)) for node in column] for column in columns]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column in columns], names=["node", "component"])

    kinds = links.select(F.col("a").alias("node"), F.col("b").alias("component")).schema
    return links.coalesce(1).mapInArrow(run, kinds).checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the undirected links (``a``, ``b``).

    The component is the smallest node it holds. Each round points neighbours at
    the smallest one in sight, from above and then from below, until every node
    points straight at its component; long chains take a number of rounds that
    grows with the logarithm of their length. Minima are aggregated before the
    shuffle and joins may split a hub's links, so no node is too popular. Each
    round's links are checkpointed to the shared folder. Few links need no rounds:
    one task goes through them. Nulls link nothing.
    """
    shared_dir(links.sparkSession)
    links = links.where("a is not null and b is not null and a != b").select("a", "b").distinct().checkpoint()
    if links.count() <= MAX_IN_ONE_TASK:
        return _in_one_task(links)
    before = None
    while True:
        # Larger neighbours of each node point at the node's smallest neighbour or itself.
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Smaller neighbours of each node, and the node, point at the smallest of them.
        down = large.where("a != b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        links = small.where("a != b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def joined_components(found: DataFrame, more: DataFrame) -> DataFrame:
    """``found`` components after further links (``a``, ``b``), which only the components that they join are gone through for."""
    held = found.select(F.col("node").alias("a"), F.col("component").alias("own"))
    ends = more.join(held, "a", "left").select(F.coalesce("own", "a").alias("own_a"), "b")
    ends = ends.join(held.withColumnRenamed("a", "b"), "b", "left").select(F.col("own_a").alias("a"), F.coalesce("own", "b").alias("b"))
    joined = connected_components(ends).toDF("component", "lowest").checkpoint()
    moved = found.join(joined, "component", "left").select("node", F.coalesce("lowest", "component").alias("component"))
    # What was linked with nothing before is a component of its own name.
    return moved.union(joined.join(found, joined["component"] == found["node"], "left_anti")).checkpoint()
