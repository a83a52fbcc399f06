"""Stock phrases of a corpus, language by language, from a weighted graph of word windows.

Texts are cut into pieces at punctuation and line breaks. An edge is a window of the
greatest phrase length and joins the two shorter windows that it overlaps. Edges alone
are counted: a shorter phrase occurs as often as edges leave it, plus once for each
piece that ends with it. A shorter phrase that mostly runs along one edge is merged
into the longer phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.textblocks import LOWER_ASCII, Words, mix, split_words, text_blocks, text_bytes
from farelens.session import shared_dir

#: Punctuation and line breaks that no phrase crosses.
BREAKS = ".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
#: Text bytes counted together before Spark adds up.
COUNTED_BYTES = 1 << 21
#: Bits of the filter that tells which pairs of words are frequent; a fuller filter lets more through.
FILTER_BITS = 1 << 27
#: Parts that each language's phrases are ranked in first.
RANKED_PARTS = 64

_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in BREAKS]] = True
_WORDS_ONLY = np.where(_BREAK, 32, LOWER_ASCII).astype(np.uint8)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _pieces(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lower-cased words, and for each how many its piece still holds, itself included."""
    words, (raw, _) = split_words(texts, _WORDS_ONLY), text_bytes(texts)
    piece = np.cumsum(_BREAK[raw])[words.begin] + words.owners()
    return words, np.searchsorted(piece, piece, "right") - np.arange(len(piece))


def _pairs(words: Words, room: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and of each one with its follower in the language; 0 where none follows."""
    hashes = words.hashes() + languages.view(np.uint64)[words.owners()]
    pairs = np.zeros(len(hashes), np.uint64)
    pairs[:-1] = mix(hashes[:-1] * _STEP + hashes[1:])
    pairs[room < 2] = 0
    return hashes, pairs


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A filter of fixed size with the pairs of neighbouring words that occur ``min_count`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", COUNTED_BYTES):
            words, room = _pieces(block.column("text"))
            pairs = _pairs(words, room, block.column("seed").to_numpy())[1]
            found, n = np.unique(pairs[room > 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["pair", "n"])

    counted = texts.select("text", "seed").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    spot = F.pmod("pair", F.lit(FILTER_BITS))
    bits = counted.where(F.col("n") >= min_count).groupBy(F.floor(spot / 32).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pair, {FILTER_BITS}) % 32 as int))")).alias("bits"))
    found, held = bits.toArrow(), np.zeros(FILTER_BITS // 32, np.uint32)
    held[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return held


def _span_texts(words: Words, chosen: np.ndarray) -> pa.Array:
    begin, size = words.begin[chosen], (words.end - words.begin)[chosen]
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = words.data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)]
    return pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def count_edges(texts: DataFrame, longest: int, min_count: int) -> DataFrame:
    """(``lang``, ``phrase``, ``words``, ``n``): how often each edge begins at a word.

    An edge has ``longest`` words, fewer where its piece ends or before a pair of
    words that is too rare for any phrase. So every word begins one edge.
    """
    sent = texts.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, min_count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", COUNTED_BYTES):
            words, room = _pieces(block.column("text"))
            if not len(room):
                continue
            hashes, pairs = _pairs(words, room, block.column("seed").to_numpy())
            spot = pairs % np.uint64(FILTER_BITS)
            held = (sent.value[spot >> np.uint64(5)] >> (spot & np.uint64(31)).astype(np.uint32) & 1 == 1) & (room > 1)
            size, edges, goes_on = np.ones(len(room), np.int64), hashes.copy(), np.ones(len(room), bool)
            for step in range(1, longest):
                goes_on[: len(held) - step + 1] &= held[step - 1 :]
                goes_on[len(held) - step + 1 :] = False
                at = np.flatnonzero(goes_on)
                edges[at] = mix(edges[at] * _STEP + hashes[at + step])
                size[at] += 1
            _, first, n = np.unique(edges, return_index=True, return_counts=True)
            size, parts = size[first], []
            for step in range(longest):
                inside = size > step
                texts_here = _span_texts(words, first[inside] + step)
                parts.append(texts_here.take(pa.array(np.cumsum(inside) - 1, mask=~inside)))
            phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()), null_handling="skip")
            languages = block.column("lang").take(pa.array(words.owners()[first]))
            yield pa.RecordBatch.from_arrays([languages, phrases.cast(pa.string()), pa.array(size), pa.array(n)], names=["lang", "phrase", "words", "n"])

    edges = texts.mapInArrow(run, "lang string, phrase string, words long, n long")
    return edges.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _first(count: Column) -> Column:
    return F.call_function("substring_index", "phrase", F.lit(" "), count.cast("int"))


def _last(count: Column) -> Column:
    return _first(-count)


def phrase_counts(edges: DataFrame, min_count: int) -> DataFrame:
    """(``lang``, ``phrase``, ``words``, ``n``) of words and phrases that occur ``min_count`` times, from the flow out of each."""
    each = edges.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(1), F.col("words").cast("int"))).alias("words"))
    flow = each.groupBy("lang", _first(F.col("words")).alias("phrase"), "words").agg(F.sum("n").alias("n"))
    return flow.where(F.col("n") >= min_count)


def stock_phrases(rows: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, min_count: int = 10, top: int = 2000, merge_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language whose parts keep together most: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has 2 to ``longest`` words within one piece and occurs ``a`` times, at least
    ``min_count``. Cut in two parts that occur ``l`` and ``r`` times, it scores a million
    times a*a/(l*r), rounded down; the cut with the lowest score counts, the first of
    equals. ``n`` is the number of words in the language. A phrase goes where a longer one
    holds it and takes ``merge_percent`` of its occurrences. Equal scores rank by ``a``, then by phrase.
    Null texts are empty, a null language is ``und``, repeated rows count each time and
    other columns aren't read. Counts are exact up to 10**16.
    """
    shared_dir(rows.sparkSession)
    texts = rows.select(F.col(text).alias("text"), F.coalesce(lang, F.lit(UNKNOWN_LANGUAGE)).alias("lang")).withColumn("seed", F.xxhash64("lang"))
    edges = count_edges(texts, longest, min_count).checkpoint()
    counts = phrase_counts(edges, min_count).checkpoint()

    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    longer = phrases.where("words > 2").select("lang", "a", F.explode(F.array(_first(F.col("words") - 1), _last(F.col("words") - 1))).alias("phrase"))
    merged = longer.groupBy("lang", "phrase").agg(F.max("a").alias("taken"))
    apart = phrases.join(merged, ["lang", "phrase"], "left").where(f"taken is null or 100 * taken < {merge_percent} * a")

    cuts = apart.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _first(F.col("cut")).alias("left"), _last(F.col("words") - F.col("cut")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    exact = "cast({} as decimal(18, 0))".format
    score = F.expr(f"(1000000 * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    scored = scored.select("lang", "phrase", "a", "best.l", "best.r", "best.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for part in ([F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))], []):
        ranks = F.row_number().over(Window.partitionBy("lang", *part).orderBy(*order))
        scored = scored.withColumn("rank", ranks.cast("long")).where(F.col("rank") <= top)
    return scored.join(edges.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
