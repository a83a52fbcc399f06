"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key, divided by its quality, so that better
documents tend to come first (Efraimidis and Spirakis). A source whose target
exceeds its size is read in whole epochs first; what is left of the target is
filled with the documents of the lowest keys, up to the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import shared_dir

#: Relative weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Times that a document may be repeated at most.
MAX_EPOCHS = 3
#: Documents that are sorted together, on average.
ROWS_PER_BUCKET = 1000
#: Quality of a text without a plain word, when one of plain words only has 1.
LEAST_QUALITY = 0.1
#: Steps of quality that tell how keys are spread.
QUALITY_STEPS = 20

WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?+(?![^\x20\x09-\x0D])"


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    Together the targets are as large as the sources. They are shared by WEIGHTS
    over the sources sorted by code point, null last; a source gets at most
    MAX_EPOCHS times its size, and what exceeds that goes to the others by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank - 1) % len(WEIGHTS) + 1).cast("double"))
    weighted = weighted.withColumn("most", MAX_EPOCHS * F.col("source_size").cast("double"))
    # Sources fill up in order of this ratio; the first that doesn't sets the level for all the rest.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("total", F.sum("source_size").over(everything))
    levels = levels.withColumn("level", (F.col("total") - full_before) / weight_left)
    open_level = F.min(F.when(F.col("most") > F.col("weight") * F.col("level"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)
    target = F.coalesce(F.least("most", F.col("weight") * open_level.getField("level")), F.col("most"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(rows: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 20) -> DataFrame:
    """Per row: key, ``text_hash``, ``size`` in words, ``source_size``, ``target``, ``taken`` words and ``copies``.

    ``taken`` counts repeats; over a source it adds up to the target, rounded.
    ``copies`` is how often the document appears, the last of a source perhaps cut.
    Null and empty texts have size 0 and are never taken; a null source is one of
    its own. Reruns agree, as keys depend on the rows' content and ``seed`` alone.
    """
    shared_dir(rows.sparkSession)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    plain = F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)), F.lit(0))
    drawn = rows.select(F.col(key).alias("key"), F.col(source).alias("source"), F.xxhash64(text).alias("text_hash"), size.alias("size"), plain.alias("plain"))
    quality = F.greatest(F.lit(LEAST_QUALITY), F.col("plain") / F.greatest("size", F.lit(1)))
    chance = (F.pmod(F.xxhash64("key", "text_hash", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    step = F.round(quality * QUALITY_STEPS).alias("step")
    drawn = drawn.select("key", "source", "text_hash", "size", step, (-F.log(chance) / quality).alias("turn")).checkpoint()

    # The share of all documents that come later follows from how many have each quality, so buckets are alike in size.
    steps = {r["step"]: r["count"] for r in drawn.groupBy("step").count().collect()}
    total = sum(steps.values())
    later = sum((n / total * F.exp(F.col("turn") * (-step / QUALITY_STEPS)) for step, n in steps.items()), F.lit(0.0))
    drawn = drawn.withColumn("bucket", F.floor((total // ROWS_PER_BUCKET + 1) * (1 - later)))
    held = drawn.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")).checkpoint()
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    targets = source_targets(held.groupBy("source").agg(F.sum("bucket_size").alias("source_size")))
    held = held.withColumn("before", before).alias("h").join(targets.alias("t"), F.expr("h.source <=> t.source")).drop(F.col("t.source"))
    placed = drawn.alias("d").join(held.alias("h"), F.expr("d.source <=> h.source and d.bucket = h.bucket")).select("d.*", "before", "source_size", "target")

    order = Window.partitionBy("source", "bucket").orderBy("turn", "key", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    earlier = F.col("before") + F.sum("size").over(order) - F.col("size")
    epochs = F.coalesce(F.floor(F.round("target") / F.col("source_size")), F.lit(0))
    budget = F.round("target").cast("long") - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), budget - earlier))
    taken = (epochs * F.col("size") + part).cast("long")
    copies = F.when(F.col("size") > 0, epochs + (part > 0).cast("long")).otherwise(0).cast("int")
    return placed.select(F.col("key").alias(key), "text_hash", "size", "source_size", "target", taken.alias("taken"), copies.alias("copies"))
