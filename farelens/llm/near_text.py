"""Near-duplicate documents: SetSketch registers propose links, full shingle sets confirm them.

A document is the set of its five-word shingles. Its sketch holds, for many hash
functions, the minimum over the set on an exponential scale. Documents that agree
in a band of registers are compared: first by the likelihood of a high similarity
given both sketches, then on the full sets. Documents with equal sets are one
class from the start. Within a bucket every class is compared with its most
popular member, then, if that leaves them in different components, with a drawn
one. Classes that are still apart are compared with those that share some of their
rarest shingles, which finds every link that is left. So neither a large group of
copies nor a passage that many documents share leads to comparing all with all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.components import connected_components, joined_components
from farelens.llm.textblocks import LOWER_ASCII, mix, split_words, text_blocks, window_hashes
from farelens.session import shared_dir

SHINGLE_WORDS = 5
#: Registers of a band.
ROWS = 5
#: How often a pair that is just similar enough may agree in none of the bands.
MAX_MISSED = 5e-7
#: Register values grow by one where the minimum falls by this factor.
BASE, RATE = 1.001, 20.0
#: Natural logarithm of how much likelier a low similarity must be to drop a pair unconfirmed.
MIN_EVIDENCE = 25.0
#: Bits of the filter that tells which documents' full sets are wanted; a fuller filter lets more through.
FILTER_BITS = 1 << 26


def _bands(min_percent: int) -> int:
    """Bands needed to miss hardly any pair of that similarity."""
    return math.ceil(math.log(MAX_MISSED) / math.log(1 - (min_percent / 100) ** ROWS))


@cache
def _factors(registers: int) -> np.ndarray:
    return np.random.default_rng(5).integers(0, 2**31, (2, registers), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(texts, LOWER_ASCII)
    hashes, first = words.hashes(), words.first
    shingles, starts = window_hashes(hashes, first, SHINGLE_WORDS)
    bounds, sets = np.searchsorted(starts, first), []
    for i, count in enumerate(words.counts):
        if 0 < count < SHINGLE_WORDS:
            own, _ = window_hashes(hashes[first[i] : first[i + 1]], np.array([0, count]), int(count))
            sets.append(mix(own + np.uint64(count)))
        else:
            sets.append(np.unique(shingles[bounds[i] : bounds[i + 1]]))
    return sets


def _set_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes that name each set, and its size."""
    keys = [[int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64)) for s in sets] for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    return *(np.array(k, np.uint64).view(np.int64) for k in keys), np.array([len(s) for s in sets], np.int64)


def _sketches(sets: list[np.ndarray], registers: int) -> np.ndarray:
    """Registers of each set; all 0 for an empty one."""
    sizes = np.array([len(s) for s in sets])
    found, factors = np.zeros((len(sets), registers), np.uint16), _factors(registers)
    if sizes.sum():
        items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        lowest = np.column_stack([np.minimum.reduceat(items * factors[0, j] + factors[1, j], starts) for j in range(registers)])
        spaced = -np.log1p(-(lowest + 0.5) / 2.0**32) / RATE
        found[sizes > 0] = np.clip(np.floor(1 - np.log(spaced) / np.log(BASE)), 0, 65535)
    return found


def sketch_documents(rows: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per row: hashes of its key and text, the size and name (``hi``, ``lo``) of its shingle set, and ``size`` registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            sets = _shingle_sets(block.column("text"))
            hi, lo, shingles = _set_keys(sets)
            registers = pa.array([r.tobytes() for r in _sketches(sets, size)], pa.binary())
            yield pa.RecordBatch.from_arrays([*block.columns[1:], *map(pa.array, (shingles, hi, lo)), registers], names=["key", "text_hash", "n_shingles", "hi", "lo", "registers"])

    given = rows.select(F.col(text).alias("text"), F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))
    kind = given.schema["key"].dataType.simpleString()
    return given.mapInArrow(run, f"key {kind}, text_hash long, n_shingles long, hi long, lo long, registers binary")


def _likely(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, min_percent: int) -> np.ndarray:
    """Whether the registers of each pair leave a similarity of ``min_percent`` possible, by joint likelihood."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(share / (1 - share), (1 - share) / share)
    similar = np.minimum(np.linspace(0, 1, 101)[None], most)
    chance = lambda x: np.maximum(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12)
    more, less = chance(share - (1 - share) * similar), chance(1 - share - share * similar)
    logs = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(np.maximum(1 - more - less, 1e-12))
    enough = np.where(similar >= min_percent / 100 - 0.01, logs, -np.inf)
    return enough.max(axis=1) > logs.max(axis=1) - MIN_EVIDENCE


def _estimate(pairs: DataFrame, classes: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of classes (``a``, ``b``) that can be similar enough by their sizes and sketches."""
    sketch = classes.select("set", "n_shingles", "registers")
    both = pairs.join(sketch.toDF("a", "size_a", "sketch_a"), "a").join(sketch.toDF("b", "size_b", "sketch_b"), "b")
    both = both.where(f"100 * least(size_a, size_b) >= {min_percent} * greatest(size_a, size_b)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                a, b = (np.array([np.frombuffer(r, np.uint16) for r in batch.column(c).to_pylist()]) for c in ("sketch_a", "sketch_b"))
                sizes = [batch.column(c).to_numpy() for c in ("size_a", "size_b")]
                yield batch.select(["a", "b"]).filter(pa.array(_likely(a, b, *sizes, min_percent)))

    return both.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(run, pairs.select("a", "b").schema)


def _wanted_sets(rows: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """(``set``, ``shingles``) of the rows that stand for the ``wanted`` classes, read again from the texts."""
    bit = F.pmod(F.col("mark"), F.lit(FILTER_BITS))
    words = wanted.select(F.floor(bit / 63).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(pmod(mark, {FILTER_BITS}), 63) as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 63 + 1, np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    sent = rows.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            spot = block.column("mark").to_numpy() % FILTER_BITS
            block = block.filter(pa.array((sent.value[spot // 63] >> (spot % 63)) & 1 == 1))
            if block.num_rows:
                sets = _shingle_sets(block.column("text"))
                shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([block.column("mark"), *map(pa.array, _set_keys(sets)[:2]), shingles], names=["mark", "hi", "lo", "shingles"])

    read = rows.select(F.col(text).alias("text"), F.xxhash64(key, F.xxhash64(text)).alias("mark")).mapInArrow(run, "mark long, hi long, lo long, shingles array<long>")
    return read.select(_name(), "mark", "shingles").join(wanted.hint("merge"), ["set", "mark"], "left_semi").drop("mark").dropDuplicates(["set"])


def _full_sets(rows: DataFrame, key: str, text: str, sets: DataFrame, classes: DataFrame) -> DataFrame:
    marks = classes.select("set", F.xxhash64("lowest.key", "lowest.text_hash").alias("mark"))
    return _wanted_sets(rows, key, text, sets.distinct().join(marks, "set"))


def _sharing_rare(sets: DataFrame, apart: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of an ``apart`` class (``set``) and another component's class that can be linked, and no link left out.

    ``sets`` holds ``set``, ``component`` and ``shingles``. Ordered by rarity, two
    sets as similar as ``min_percent`` share one of the first shingles of each, as many
    as may be missing from the other and one more. The first one that they share
    also has enough shingles behind it in both.
    """
    each = sets.select("set", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counted = each.join(each.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1"), "shingle", "left")
    # A shingle that no other set holds takes a place among the first ones but meets nothing.
    rarest = Window.partitionBy("set").orderBy(F.coalesce("uses", F.lit(1)), "shingle")
    counted = counted.withColumn("place", F.row_number().over(rarest))
    first = counted.where(f"uses is not null and place <= n - ceil({min_percent} * n / 100) + 1")
    placed = sets.select("set", "component").join(apart.select("set").distinct().withColumn("seeks", F.lit(True)), "set", "left")
    first = first.join(placed, "set").select("set", "component", "shingle", "n", "place", F.coalesce("seeks", F.lit(False)).alias("seeks"))
    seekers = first.where("seeks").drop("seeks").toDF("other", "other_component", "shingle", "other_n", "other_place")
    common = "(1 + least(n - place, other_n - other_place))"
    possible = f"100 * {common} >= {min_percent} * (n + other_n - {common})"
    return first.join(seekers, "shingle").where(f"component != other_component and (set < other or not seeks) and {possible}")


def _name() -> Column:
    return F.struct("hi", "lo").alias("set")


def _confirm(rows: DataFrame, key: str, text: str, pairs: DataFrame, classes: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = _estimate(pairs, classes, min_percent).checkpoint()
    sets = _full_sets(rows, key, text, pairs.select(F.explode(F.array("a", "b")).alias("set")), classes)
    both = pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= min_percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.select("a", "b", "shingles_a", "shingles_b").mapInArrow(run, pairs.select("a", "b").schema)


def _ordered(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def near_duplicates(rows: DataFrame, key: str = "doc_id", text: str = "text", min_percent: int = 85) -> DataFrame:
    """Per row: key, ``text_hash``, ``n_shingles``, ``component_id``, ``kept`` and ``chosen``.

    Rows are linked if both hold at least ``min_percent`` percent of all their shingles.
    ``component_id`` is the smallest key reachable over links and ``kept`` tells
    whether the row has that key. ``chosen`` marks the text hash that stands for
    the component where several rows carry its key. Rows without words link with
    nothing and are kept. Null keys are reachable but never the smallest, unless
    a component has no other.
    """
    shared_dir(rows.sparkSession)
    bands = _bands(min_percent)
    sketches = sketch_documents(rows, key, text, bands * ROWS).checkpoint()
    worded = sketches.where("n_shingles > 0").withColumn("set", F.struct("hi", "lo"))
    lowest = F.min(F.struct(F.col("key").isNull(), "key", "text_hash")).alias("lowest")
    classes = worded.groupBy("set").agg(lowest, F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    classes = classes.checkpoint()

    band = F.expr(f"transform(sequence(0, {bands - 1}), i -> xxhash64(i, substring(registers, i * {2 * ROWS} + 1, {2 * ROWS})))")
    members = classes.select("set", F.explode(band).alias("band")).repartition("band")
    # Near copies share most of their buckets; of those with the same members one is enough.
    names = [F.bit_xor(F.xxhash64(F.lit(i), "set")).alias(f"name{i}") for i in range(2)]
    sizes = members.groupBy("band").agg(F.count("*").alias("size"), *names).where("size > 1")
    sizes = sizes.groupBy("size", "name0", "name1").agg(F.min("band").alias("band")).select("band", "size")
    members = members.join(sizes, "band").checkpoint()
    # The class that meets most others leads its buckets.
    popular = members.groupBy("set").agg(F.sum("size").alias("met"))
    leaders = members.join(popular, "set").groupBy("band").agg(F.max(F.struct("met", "set")).getField("set").alias("leader"))
    led = members.join(leaders, "band")
    first = led.where("set != leader").select(*_ordered(F.col("set"), F.col("leader"))).distinct().checkpoint()
    links = _confirm(rows, key, text, first, classes, min_percent).checkpoint()
    found = connected_components(links)

    # Classes still apart from their bucket's leader meet another member of its component, drawn
    # for each bucket, and those that are apart even then meet all members that share rare shingles.
    component, tried = F.coalesce("component", "set"), first
    for drawn in (True, False):
        placed = led.join(found.withColumnRenamed("node", "set"), "set", "left").withColumn("component", component)
        heads = placed.where("set = leader").select("band", F.col("component").alias("main"))
        placed = placed.join(heads, "band").select("band", "set", "component", "main").checkpoint()
        apart = placed.where("component != main").select("band", F.col("set").alias("other"), F.col("component").alias("own"))
        if drawn:
            lot = F.max(F.struct(F.xxhash64("band", "set"), "set")).getField("set").alias("set")
            met = placed.where("component = main").groupBy("band").agg(lot).join(apart, "band")
        else:
            mixed = placed.join(apart.select("band").distinct(), "band", "left_semi").select("set", "component").distinct()
            full = _full_sets(rows, key, text, mixed.select("set"), classes).join(mixed, "set").checkpoint()
            met = _sharing_rare(full, apart.select(F.col("other").alias("set")), min_percent)
        rest = met.select(*_ordered(F.col("set"), F.col("other"))).distinct().join(tried, ["a", "b"], "left_anti").checkpoint()
        if rest.isEmpty():
            continue
        tried = tried.union(rest)
        more = _confirm(rows, key, text, rest, classes, min_percent).checkpoint()
        if not more.isEmpty():
            found = joined_components(found, more)

    grouped = classes.select("set", "lowest").join(found.withColumnRenamed("node", "set"), "set", "left").withColumn("component", component)
    heads = grouped.groupBy("component").agg(F.min("lowest").alias("head"))
    heads = grouped.join(heads, "component").select("set", "head")
    result = sketches.withColumn("set", F.when(F.col("n_shingles") > 0, F.struct("hi", "lo"))).join(heads, "set", "left")
    alone = F.col("n_shingles") == 0
    return result.select(
        F.col("key").alias(key), "text_hash", "n_shingles",
        F.when(alone, F.col("key")).otherwise(F.col("head.key")).alias("component_id"),
        (alone | F.col("key").eqNullSafe(F.col("head.key"))).alias("kept"),
        (alone | (F.col("key").eqNullSafe(F.col("head.key")) & (F.col("text_hash") == F.col("head.text_hash")))).alias("chosen"),
    )
