"""Toxicity scores from two class-conditional Kneser-Ney models of the characters in words.

One model is fitted on toxic texts, one on ordinary texts. Both back off to the
same lower-order counts, so an expression that neither class has seen gets the
same probability from both and says nothing. A text's evidence is the difference
of the two log-likelihoods, normalised by length: over the whole text, over its
most toxic passage and over its most toxic words, since a few insults in a long
text are enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.textblocks import LETTERS_ONLY, Words, append_columns, split_words, sums_by_text, text_blocks

#: Characters (bytes of UTF-8) in an n-gram: the last is predicted from those before it.
ORDER = 7
#: Taken from each count of the shared lower orders.
DISCOUNT = 0.75
#: Taken from a class's counts of 0, 1, 2 and more: an expression seen once says nothing about its class.
CLASS_DISCOUNTS = np.array([0.0, 1.0, 1.5, 2.0])
#: Words in the passages that are compared within a text.
PASSAGE = 16
#: Most labelled texts that a model is fitted on; more are thinned by a hash of the text.
MAX_TRAINING_TEXTS = 20_000
#: Distinct words that make up a text's strongest evidence.
STRONGEST = 3
EVIDENCE = ("constant", "overall", "passage", "strongest", "damped")

TOXICITY_FIELDS = T.StructType([T.StructField("score", T.DoubleType())])
_GRAM_FIELDS = "gram long, toxic long, ordinary long"


def _distinct_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the lower-cased texts, one position of each distinct word, and each word's distinct index."""
    words = split_words(pc.utf8_lower(texts.cast(pa.large_string())), LETTERS_ONLY)
    _, place, index = np.unique(words.hashes(), return_index=True, return_inverse=True)
    return words, place, index


def _grams(words: Words, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ORDER bytes packed into one number for each character of some words, and the first gram of each word.

    A word is led and closed by a space; positions before it count as zero.
    """
    sizes = words.end[place] - words.begin[place] + 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    spot = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    source = np.repeat(words.begin[place], sizes) + spot
    padded = np.append(words.data, 32).astype(np.int64)
    closing = np.zeros(first[-1], bool)
    closing[first[1:] - 1] = True
    letters = np.where(closing, 32, padded[np.minimum(source, len(words.data))])
    packed = letters.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(letters)
        earlier[back:] = letters[:-back] if len(letters) > back else letters[:0]
        packed |= np.where(spot > back - 1, earlier, np.where(spot == back - 1, 32, 0)) << (8 * back)
    return packed, first


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of seen n-grams and contexts, and the calibration of a text's evidence."""

    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The columns of EVIDENCE for each text: log-likelihood differences per word.

        Longer ordinary texts hold stronger chance evidence, so the last column
        damps the strongest words by the text's length. Without words all but
        the constant are 0.
        """
        words, place, index = _distinct_words(texts)
        grams, starts = _grams(words, place)
        ratio = _look_up(self.contexts, self.context_ratios, grams >> 8, 0.0)
        ratio = _look_up(self.grams, self.ratios, grams, ratio)
        each = np.zeros(len(index))
        # A word speaks once in a text, however often the text repeats it.
        _, once = np.unique(words.owners() * len(place) + index, return_index=True)
        each[once] = sums_by_text(ratio, starts)[index[once]]
        total = np.concatenate([[0.0], np.cumsum(each)])
        overall = sums_by_text(each, words.first) / np.maximum(words.counts, 1)
        # A passage starts at every word and ends with its text at the latest.
        ends = np.minimum(np.arange(len(each)) + PASSAGE, np.repeat(words.first[1:], words.counts))
        passages = (total[ends] - total[:-1]) / PASSAGE
        worst = np.zeros(len(overall))
        some = words.counts > 0
        if some.any():
            worst[some] = np.maximum.reduceat(passages, words.first[:-1][some])
        strongest = np.zeros(len(overall))
        for _ in range(STRONGEST if some.any() else 0):
            top = np.zeros(len(overall))
            top[some] = np.maximum.reduceat(each, words.first[:-1][some])
            strongest += np.maximum(top, 0) / STRONGEST
            each[(each >= np.repeat(top, words.counts)) & (each > 0)] = 0
        return np.column_stack([np.ones(len(overall)), overall, worst, strongest, strongest / np.log(words.counts + 99)])

    def score(self, texts: pa.Array) -> list[pa.Array]:
        return [pa.array(1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.weights, -500, 500))))]


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: np.ndarray | float) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(default, wanted.shape).astype(float)
    spot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[spot] == wanted, values[spot], default)


def _shared_probabilities(grams: np.ndarray, length: int) -> np.ndarray:
    """Kneser-Ney probability of the last byte of each distinct ``length``-gram after the bytes before it,
    from the number of different bytes that precede each shorter n-gram in either class."""
    if length == 0:
        return np.full(len(grams), 1 / 256)
    shorter, index, spread = np.unique(grams & ((1 << 8 * length) - 1), return_inverse=True, return_counts=True)
    lower = _shared_probabilities(shorter, length - 1)
    context, where = np.unique(shorter >> 8, return_inverse=True)
    total = np.bincount(where, spread, len(context))[where]
    kinds = np.bincount(where, minlength=len(context))[where]
    return ((spread - DISCOUNT + DISCOUNT * kinds * lower) / total)[index]


def _fit_ratios(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted n-grams with their log-likelihood ratio, and contexts with that of a byte not seen after them."""
    order = np.argsort(grams)
    grams, logs, context_logs = grams[order], [], []
    shared = _shared_probabilities(grams, ORDER - 1)
    contexts, where = np.unique(grams >> 8, return_inverse=True)
    for counts in (toxic[order], ordinary[order]):
        taken = CLASS_DISCOUNTS[np.minimum(counts, len(CLASS_DISCOUNTS) - 1)]
        total, given = np.bincount(where, counts, len(contexts)), np.bincount(where, taken, len(contexts))
        # A context without counts in this class leaves everything to the shared model.
        left = np.where(total > 0, given / np.maximum(total, 1), 1.0)
        seen = (counts - taken) / np.maximum(total, 1)[where]
        logs.append(np.log(seen + left[where] * shared))
        context_logs.append(np.log(left))
    return grams, logs[0] - logs[1], contexts, context_logs[0] - context_logs[1]


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a lightly penalised logistic regression, by Newton steps; classes weigh alike."""
    weights = np.zeros(evidence.shape[1])
    balance = np.where(toxic, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))
    penalty = np.array([1e-6] + [1e-2] * (evidence.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (balance * (toxic - p)) - penalty * weights
        curve = (evidence * (balance * p * (1 - p))[:, None]).T @ evidence + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _count_grams(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words, place, index = _distinct_words(block.column("text"))
            owner_toxic = np.repeat(block.column("toxic").to_numpy(zero_copy_only=False).astype(bool), words.counts)
            grams, first = _grams(words, place)
            distinct, where = np.unique(grams, return_inverse=True)
            counts = []
            for mine in (owner_toxic, ~owner_toxic):
                uses = np.bincount(index[mine], minlength=len(place))
                counts.append(np.bincount(where, np.repeat(uses, np.diff(first)), len(distinct)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(distinct), *map(pa.array, counts)], names=["gram", "toxic", "ordinary"])

    counted = rows.select("text", "toxic").mapInArrow(run, _GRAM_FIELDS)
    return counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def fit_toxicity(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Fit both models on ``labelled`` rows of ``text`` and boolean ``toxic``; rows with a null are left out.

    At most about ``max_texts`` rows are used, chosen by a hash of the text. A
    fifth of them sets the calibration, the others give the counts. Without
    rows of both classes every text scores the same.
    """
    rows = labelled.select("text", F.col("toxic").cast("boolean").alias("toxic")).where("text is not null and toxic is not null")
    rows = rows.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40))
    share = min(1.0, max_texts / max(1, rows.count()))
    counts = _count_grams(rows.where(F.col("draw") < 0.8 * share)).toArrow()
    columns = [counts.column(c).to_numpy().astype(np.int64) for c in ("gram", "toxic", "ordinary")]
    model = ToxicityModel(*_fit_ratios(*columns), np.zeros(len(EVIDENCE)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            evidence = model.evidence(block.column("text"))
            yield pa.RecordBatch.from_arrays([*map(pa.array, evidence.T.copy()), block.column("toxic")], names=[*EVIDENCE, "toxic"])

    held = rows.where((F.col("draw") >= 0.8 * share) & (F.col("draw") < share)).select("text", "toxic")
    seen = held.mapInArrow(weigh, ", ".join(f"{n} double" for n in EVIDENCE) + ", toxic boolean").toArrow()
    toxic = seen.column("toxic").to_numpy().astype(float)
    if 0 < toxic.sum() < len(toxic):
        model.weights = _calibrate(np.column_stack([seen.column(c).to_numpy() for c in EVIDENCE]), toxic)
    return model


def score_toxicity(rows: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``rows`` with ``score``, the calibrated probability that each whole text is toxic.

    Null and empty texts get the score of no evidence. Repeated rows score
    alike; an input column named ``score`` is replaced.
    """
    sent = rows.sparkSession.sparkContext.broadcast(model)
    return append_columns(rows, text, TOXICITY_FIELDS, lambda texts: sent.value.score(texts))
