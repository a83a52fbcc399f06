"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

N-grams of one to three letters are hashed to a fixed number of slots. The
weights are fitted with follow-the-regularised-leader and an elastic-net
penalty, which leaves most slots at zero, and the predicted probabilities are
then softened or sharpened by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.textblocks import append_columns, mix, text_blocks, text_bytes

MAX_ORDER = 3
SLOT_BITS = 16
#: About how many labelled texts the weights are fitted on; more are thinned by a hash of the text.
MAX_TRAINING_TEXTS = 6_000
#: Texts of each language that are fitted at least, if it has as many.
LEAST_TEXTS = 20
EPOCHS = 3
#: Step size, its offset, and the two penalties of follow-the-regularised-leader.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 1e-4, 1e-4
#: Lifts term frequencies, which are shares of a text's n-grams, to a useful size for the steps.
SCALE = 10.0
UNDETERMINED = "und"

LANGUAGE_FIELDS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


@cache
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    letter = np.fromiter((not 0xD800 <= c < 0xE000 and chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letter, points, np.uint32(32))


def _slots(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each n-gram length the slot of the n-gram that starts at each character; the texts' bounds; which hold a letter.

    Runs of other characters than letters count as they stand, as spaces. An
    n-gram at the end of a text reaches into the space that follows it.
    """
    data, bounds = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    first = np.minimum(heads[bounds], len(points))
    # A space goes before each text, so that no n-gram joins two of them and first letters show.
    shifted = np.full(len(points) + len(texts), 32, np.uint64)
    owner = np.repeat(np.arange(1, len(texts) + 1), np.diff(first))
    letters = _letters()[points]
    shifted[np.arange(len(points)) + owner] = letters
    first = first + np.arange(len(texts) + 1)
    has_letter = np.concatenate([[0], np.cumsum(shifted != 32)])
    keys, slots = np.zeros(len(shifted), np.uint64), []
    for order in range(MAX_ORDER):
        following = np.full(len(shifted), 32, np.uint64)
        following[: len(shifted) - order] = shifted[order:]
        keys = keys * np.uint64(0x110001) + following + np.uint64(1)
        slots.append((mix(keys) >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return slots, first, has_letter[first[1:]] > has_letter[first[:-1]]


@dataclass
class LanguageModel:
    """Weights by slot and language, already multiplied by the slots' inverse document frequency."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        slots, first, has_letter = _slots(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for of_order in slots:
            for k in range(len(self.languages)):
                run = np.concatenate([[0.0], np.cumsum(self.weights[k][of_order], dtype=np.float64)])
                total[:, k] += run[first[1:]] - run[first[:-1]]
        return SCALE * total / np.maximum(np.diff(first), 1)[:, None] + self.bias, has_letter

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        margins, has_letter = self.margins(texts)
        if not self.languages:
            return [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        chance = _softmax(margins / self.temperature)
        best = chance.argmax(axis=1)
        names = np.where(has_letter, np.array(self.languages, object)[best], UNDETERMINED)
        return [pa.array(names, pa.string()), pa.array(np.where(has_letter, chance.max(axis=1), 0.0))]


def _softmax(margins: np.ndarray) -> np.ndarray:
    grown = np.exp(margins - margins.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def _term_frequencies(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct slots of each text and the share of its characters that start them."""
    slots, first, _ = _slots(texts)
    for begin, end in zip(first[:-1], first[1:]):
        own, counts = np.unique(np.concatenate([s[begin:end] for s in slots]), return_counts=True)
        yield own, counts / max(end - begin, 1)


def _document_frequencies(rows: DataFrame) -> np.ndarray:
    """In how many of all the texts each slot occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << SLOT_BITS, np.int64)
        for block in text_blocks(batches, "text"):
            slots, first, _ = _slots(block.column("text"))
            for begin, end in zip(first[:-1], first[1:]):
                present = np.zeros(1 << SLOT_BITS, bool)
                for of_order in slots:
                    present[of_order[begin:end]] = True
                found += present
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["slot", "texts"])

    counted = rows.select("text").mapInArrow(run, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    total = np.zeros(1 << SLOT_BITS)
    total[counted.column("slot").to_numpy()] = counted.column("texts").to_numpy()
    return total


def _follow_the_leader(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights (language by slot) and biases; slots whose evidence stays within L1 keep weight 0."""
    slots = 1 << SLOT_BITS  # one more slot is the bias
    z, n = np.zeros((kinds, slots + 1)), np.zeros((kinds, slots + 1))

    def weights(own: np.ndarray | slice) -> np.ndarray:
        pull, scale = z[:, own], (BETA + np.sqrt(n[:, own])) / ALPHA + L2
        return np.where(np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) / scale)

    draw = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in draw.permutation(len(samples)):
            own, values = np.append(samples[i][0], slots), np.append(samples[i][1], 1.0)
            now = weights(own)
            chance = _softmax((now @ values)[None])[0]
            chance[labels[i]] -= 1
            slope = chance[:, None] * values
            grown = n[:, own] + slope**2
            z[:, own] += slope - (np.sqrt(grown) - np.sqrt(n[:, own])) / ALPHA * now
            n[:, own] = grown
    final = weights(slice(None))
    return final[:, :-1], final[:, -1]


def fit_language(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on rows of ``text`` and ``lang``; rows with a null or without a letter teach nothing.

    Document frequencies count every given row, and every language among them is
    learned. The weights are fitted on about ``max_texts`` rows chosen by a hash
    of the text, and more of rare languages: each gets half of an even share if it
    has as many. A fifth of each is held back to set the temperature.
    """
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    rows = rows.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1 << 40)))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("texts"), F.min("draw").alias("lowest")).collect()
    languages = sorted(found.lang for found in sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << SLOT_BITS), np.float32), np.zeros(0))
    size = sum(found.texts for found in sizes)
    frequency = _document_frequencies(rows)
    rarity = np.log((1 + size) / (1 + frequency)) + 1
    least = max(LEAST_TEXTS, max_texts // (2 * len(sizes)))
    # The lowest draw is always in, as all texts of a language may be copies of one.
    limits = {found.lang: max(found.lowest, int(min(1.0, max(max_texts / size, least / found.texts)) * (1 << 40))) for found in sizes}
    most = F.create_map(*[F.lit(part) for limit in limits.items() for part in limit])
    drawn = rows.where(F.col("draw") <= most[F.col("lang")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()
        for block in text_blocks(batches, "text"):
            names = list(zip(block.column("lang").to_pylist(), block.column("draw").to_pylist()))
            fresh = [i for i, name in enumerate(names) if name not in seen and not seen.add(name)]
            block = block.take(pa.array(fresh, pa.int64()))
            found = list(_term_frequencies(block.column("text")))
            slots, shares = pa.array([s for s, _ in found], pa.list_(pa.int64())), pa.array([v for _, v in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([block.column("lang"), block.column("draw"), slots.cast(pa.list_(pa.int32())), shares.cast(pa.list_(pa.float32()))], names=["lang", "draw", "slots", "shares"])

    sample = drawn.mapInArrow(run, "lang string, draw long, slots array<int>, shares array<float>").toArrow()
    # Copies of a text count once, whichever tasks have read them.
    places = {name: i for i, name in enumerate(zip(sample.column("lang").to_pylist(), sample.column("draw").to_pylist()))}
    sample = sample.take(pa.array([places[name] for name in sorted(places)], pa.int64()))
    labels = np.array([languages.index(name) for name in sample.column("lang").to_pylist()])
    samples = []
    for column_slots, column_shares in zip(sample.column("slots"), sample.column("shares")):
        own = column_slots.values.to_numpy()
        samples.append((own, SCALE * column_shares.values.to_numpy().astype(float) * rarity[own]))
    held = (np.arange(len(samples)) - np.searchsorted(labels, labels)) % 5 == 4
    weights, bias = _follow_the_leader([s for s, h in zip(samples, held) if not h], labels[~held], len(languages))
    model = LanguageModel(languages, (weights * rarity).astype(np.float32), bias)
    if held.any():
        margins = np.array([weights[:, own] @ values + bias for (own, values), h in zip(samples, held) if h])
        losses = {t: -np.log(_softmax(margins / t)[np.arange(held.sum()), labels[held]] + 1e-12).mean() for t in np.geomspace(0.5, 20, 60)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def predict_language(rows: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``rows`` with ``lang_pred`` and its calibrated probability ``score`` for every whole text.

    Texts that are null, empty or without a letter are ``und`` with score 0, as
    are all texts if the model has learned no language. Repeated rows are judged
    alike; input columns that carry an output's name are replaced.
    """
    sent = rows.sparkSession.sparkContext.broadcast(model)
    return append_columns(rows, text, LANGUAGE_FIELDS, lambda texts: sent.value.predict(texts))
