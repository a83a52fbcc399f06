"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random with fast Hadamard transforms; the axis that it then
lies closest to, with its sign, is one hash. Some hashes together name a bucket.
Each vector also enters the buckets that it missed most narrowly. Vectors of a
bucket are compared block against block, so no task holds a whole large bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.components import connected_components
from farelens.llm.textblocks import mix
from farelens.session import shared_dir

MIN_COSINE = 0.93
#: Of pairs with that cosine about one in a thousand shares no bucket.
TABLES, HASHES, PROBES = 7, 3, 3
#: Vectors of a bucket in one block.
BLOCK_ROWS = 512


def _hadamard(rows: np.ndarray) -> np.ndarray:
    step = 1
    while step < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), -1)
        step *= 2
    return rows / np.sqrt(rows.shape[1])


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """TABLES * (PROBES + 1) bucket numbers for each row: the buckets it falls into and the nearest others."""
    count, width = vectors.shape
    padded = np.zeros((count, max(4, 1 << (width - 1).bit_length())))
    padded[:, :width] = vectors
    draw, rows, keys = np.random.default_rng(width), np.arange(count), []
    for table in range(TABLES):
        axes, losses = [], []
        for _ in range(HASHES):
            turned = padded
            for signs in draw.choice([-1.0, 1.0], (3, padded.shape[1])):
                turned = _hadamard(turned * signs)
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :3]
            height = np.take_along_axis(turned, best, 1)
            axes.append(best * 2 + (height > 0))
            losses += [np.abs(height[:, 0]) - np.abs(height[:, 1]), np.abs(height[:, 0]) - np.abs(height[:, 2])]
        nearest = np.argsort(np.stack(losses, 1), axis=1, kind="stable")
        for probe in range(PROBES + 1):
            key = np.full(count, table + 1, np.uint64)
            for place in range(HASHES):
                choice = np.zeros(count, np.int64)
                if probe:
                    swapped = nearest[:, probe - 1]
                    choice = np.where(swapped // 2 == place, swapped % 2 + 1, 0)
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + axes[place][rows, choice].astype(np.uint64))
            keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        widths = np.array([len(v) for v in whole.column("vector")])
        for width in np.unique(widths):
            alike = whole.filter(pa.array(widths == width))
            for start in range(0, alike.num_rows, 1024):
                batch = alike.slice(start, 1024)
                vectors = _matrix(batch.column("vector"))
                keys = bucket_keys(vectors / np.abs(vectors).max(axis=1, keepdims=True))
                group = mix(batch.column("group").to_numpy().view(np.uint64) + np.uint64(width)).view(np.int64)
                buckets = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), (keys ^ group[:, None]).ravel())
                yield pa.RecordBatch.from_arrays([batch.column("node"), buckets], names=["node", "buckets"])


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest bucket number that both rows hold, for each pair of rows."""
    found = np.empty(len(a), np.int64)
    for start in range(0, len(a), 4096):
        left, right = a[start : start + 4096], b[start : start + 4096]
        shared = (left[:, :, None] == right[:, None, :]).any(axis=2)
        found[start : start + 4096] = np.where(shared, left, np.iinfo(np.int64).max).min(axis=1)
    return found


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Links between the two blocks that ``rows`` hold: each row's number of them, and a smaller row to join it with."""
    vectors, side = _matrix(rows.column("vector").combine_chunks()), rows.column("block").to_numpy()
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    near = vectors @ vectors.T >= MIN_COSINE
    i, j = rows.column("i")[0].as_py(), rows.column("j")[0].as_py()
    if i != j:  # pairs within a block are compared where it meets itself
        near &= side[:, None] != side[None]
    np.fill_diagonal(near, False)
    a, b = np.nonzero(np.triu(near))
    keys = _matrix_of_keys(rows.column("buckets").combine_chunks())
    new = _first_shared(keys[a], keys[b]) == rows.column("bucket")[0].as_py()
    weight, size = rows.column("copies").to_numpy().astype(float), len(vectors)
    links = np.bincount(a[new], weight[b[new]], size) + np.bincount(b[new], weight[a[new]], size)
    lowest = np.arange(size)
    while len(a):
        low, before = np.minimum(lowest[a], lowest[b]), lowest.copy()
        np.minimum.at(lowest, a, low)
        np.minimum.at(lowest, b, low)
        lowest = lowest[lowest]
        if (lowest == before).all():
            break
    linked = np.zeros(size, bool)
    linked[a] = linked[b] = True
    nodes = rows.column("node").combine_chunks()
    result = pa.RecordBatch.from_arrays([nodes, pa.array(links.astype(np.int64)), nodes.take(pa.array(lowest))], names=["node", "links", "joined"])
    return result.filter(pa.array(linked))


def _matrix_of_keys(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by bucket and pair of blocks; each run of them is compared."""
    held: list[pa.RecordBatch] = []
    mark = None
    for batch in batches:
        marks = np.stack([batch.column(c).to_numpy() for c in ("bucket", "i", "j")], 1)
        cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1), len(marks)] if len(marks) else [0]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if held and tuple(marks[begin]) != mark:
                yield _compare(pa.Table.from_batches(held))
                held = []
            mark = tuple(marks[begin])
            held.append(batch.slice(begin, end - begin))
    if held:
        yield _compare(pa.Table.from_batches(held))


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per row: key, ``n_links``, ``component_id`` (smallest key reachable over links) and ``kept``.

    Vectors with equal labels are linked if their cosine is at least MIN_COSINE.
    A null, empty or all-zero vector, one with a null, NaN or infinite value, and
    one without a label link with nothing; such a row is its own component.
    Equal vectors are compared once and count as often as they occur. Vectors of
    different lengths aren't linked.
    """
    shared_dir(rows.sparkSession)
    given = rows.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.expr("label is not null and size(vector) > 0 and exists(vector, x -> x != 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    name = F.unhex(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), "label", "vector")), 16, "0") for seed in (1, 2)]))
    named = given.withColumn("node", F.when(F.coalesce(sound, F.lit(False)), name))
    classes = named.where("node is not null").groupBy("node", "label", "vector").agg(F.min("key").alias("lowest"), F.count("*").alias("copies"))
    classes = classes.withColumn("group", F.xxhash64("label")).drop("label").checkpoint()
    hashed = classes.select("node", "group", "vector").mapInArrow(_hash_vectors, "node binary, buckets array<long>").checkpoint()

    members = hashed.select("node", F.explode(F.array_distinct("buckets")).alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS)
    placed = members.join(sizes, "bucket").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = placed.select("bucket", "node", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    met = met.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node")
    full = met.join(classes.select("node", "vector", "copies"), "node").join(hashed, "node")
    full = full.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "node")
    found = full.mapInArrow(_compare_blocks, "node binary, links long, joined binary")
    found = found.groupBy("node", "joined").agg(F.sum("links").alias("links")).checkpoint()

    components = connected_components(found.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    grouped = classes.select("node", "lowest", "copies").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = grouped.groupBy("component").agg(F.min("lowest").alias("head"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = grouped.join(heads, "component").join(links, "node", "left")
    known = known.select("node", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = named.select("key", "node").join(known, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("head"))
    return result.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))
