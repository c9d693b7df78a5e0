"""Scores documents for toxicity and points at the sentences that make them so.

Only documents are labelled, yet a few sentences make a document toxic. The model scores
sentences and combines them by noisy-or: a document is toxic unless every sentence is
harmless. Training on document labels thereby finds the sentences itself.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents to learn from, and their characters, at most, of each label.
SAMPLE, SAMPLE_CHARS = 3000, 50_000_000
#: Beginnings of words that count as features beside the words, for inflected and compound words.
STEMS = (4, 5)
#: Log-odds of a sentence without known words, at first: low, as a long document has many.
HARMLESS = -10.0
STEPS, RATE, L1 = 200, 1.0, 5e-4
CACHED_WORDS = 200_000
SENTENCE_END = re.compile(r"[.!?\n]+")
EDGES = "\"'`()[]{}<>,;:|*%&$#@~^_+=/\\-"
OFFENDING = "array<struct<sentence: int, text: string, score: double>>"


def sentences(text: str | None) -> list[str]:
    """The sentences of a text; one empty sentence if it has none."""
    return [s for s in SENTENCE_END.split((text or "").lower()) if s.strip()] or [""]


def word_features(word: str) -> list[str]:
    """The word without marks at its edges, and its beginnings."""
    word = word.strip(EDGES)
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)] if word else []


class WordWeights(dict):
    """Weight of each word, with its beginnings; remembers the words it has met."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        total = self[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return total


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    @cached_property
    def scorer(self) -> Callable[[str | None], tuple[float, list[dict]]]:
        """A function from a text to its score and its offending sentences.

        It stays with the model, so that a worker remembers words from task to task.
        """
        weigh = WordWeights(self.weights).__getitem__

        def score(text: str | None) -> tuple[float, list[dict]]:
            parts = sentences(text)
            logits = np.array([sum(map(weigh, dict.fromkeys(s.split()))) for s in parts]) + self.bias
            each = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            harmless = -np.logaddexp(0, logits).sum()
            bad = np.flatnonzero(each >= 0.5)
            return float(-np.expm1(harmless)), [{"sentence": int(i), "text": parts[i].strip(), "score": float(each[i])} for i in bad]

        return score


def train(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Fit sentence weights to document labels by proximal gradient steps on the noisy-or likelihood."""
    def found(sentence: str) -> Iterator[str]:
        return (f for w in dict.fromkeys(sentence.split()) for f in word_features(w))

    # A word that hardly any toxic sentence has can't make one toxic; leaving it out keeps the rest small.
    seen = Counter(f for text, bad in zip(texts, toxic) if bad for s in sentences(text) for f in found(s))
    vocabulary = {f: i for i, f in enumerate(f for f, n in seen.items() if n >= 3)}
    del seen
    features, sizes, owner = array("q"), array("q"), array("q")
    for doc, text in enumerate(texts):
        for sentence in sentences(text):
            before = len(features)
            features.extend(vocabulary[f] for f in found(sentence) if f in vocabulary)
            sizes.append(len(features) - before)
            owner.append(doc)
    features, sizes, owner = (np.frombuffer(x, np.int64) for x in (features, sizes, owner))
    n, labels = len(owner), np.asarray(toxic, float)
    where = np.repeat(np.arange(n), sizes)
    weights, bias = np.zeros(len(vocabulary)), HARMLESS
    squares, bias_squares = np.full(len(vocabulary), 1e-8), 1e-8
    for _ in range(STEPS):
        logits = bias + np.bincount(where, weights[features], n)
        each = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        harmless = np.exp(-np.bincount(owner, np.logaddexp(0, logits), len(labels)))
        pull = np.where(labels == 1, harmless / np.maximum(1 - harmless, 1e-9), -1.0)[owner] * each / len(labels)
        slope, bias_slope = np.bincount(features, pull[where], len(vocabulary)), pull.sum()
        squares += slope**2
        bias_squares += bias_slope**2
        step = RATE / np.sqrt(squares)
        weights += step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * L1, 0)
        bias += RATE * bias_slope / np.sqrt(bias_squares)
    return ToxicityModel({w: float(weights[i]) for w, i in vocabulary.items() if weights[i]}, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample`` documents of each label, those with the smallest hashes of their ids.

    Of these, the first that have ``SAMPLE_CHARS`` characters together reach the driver.
    Rows without a text or a label teach nothing. Without labels of both kinds nothing is toxic.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    chosen = None
    for toxic in (0, 1):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    so_far = F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("chars", so_far)  # a few thousand rows
    rows = found.where(F.col("chars") <= SAMPLE_CHARS).orderBy("doc_id", "text").collect()
    if len({r["toxic"] for r in rows}) < 2:
        return ToxicityModel({}, HARMLESS)
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``offending``, the sentences to blame.

    Null and empty texts count as one harmless sentence. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = shared.value.scorer
        for batch in batches:
            found = [one(x.as_py()) for x in batch]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], kind)], ["toxicity", "offending"])

    kind = pa.list_(pa.struct([("sentence", pa.int32()), ("text", pa.string()), ("score", pa.float64())]))
    scored = F.arrow_udf(score, f"toxicity double, offending {OFFENDING}")("text")
    return docs.withColumn("toxicity", scored).withColumns({"offending": F.col("toxicity.offending"), "toxicity": F.col("toxicity.toxicity")})
