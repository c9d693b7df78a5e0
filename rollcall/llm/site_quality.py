"""Judges the quality of documents by their text and by the sites they come from.

A classifier gives each document a first probability. Hierarchical empirical Bayes then adds
what the other documents of its host, and of its part of the host, look like: each level's
mean is shrunk toward the level above, the more the fewer documents it has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import stored

#: Labelled documents to fit the classifier on, at most.
SAMPLE = 20_000
FEATURES = 10
UPPER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SENTENCE_MARKS = b".,;:?\"')"
#: Prior strengths, in documents, stay between these.
WEAKEST, STRONGEST = 1.0, 1e6


def text_features(text: bytes | None) -> list[float]:
    """Length, repetition and shares of kinds of characters; zeros but for the constant if the text is empty."""
    words = (text or b"").split()
    if not words:
        return [1.0] + [0.0] * (FEATURES - 1)
    size, n = len(text), len(words)
    share = lambda kind: 1 - len(text.translate(None, kind)) / size
    odd_ends = sum(w[-1] in MARKS and w[-1] not in SENTENCE_MARKS for w in words)
    return [
        1.0,
        np.log1p(n),
        len(set(words)) / n,
        len(set(words)) / np.sqrt(n),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        size / n / 10,
        share(UPPER),
        share(DIGITS),
        share(MARKS),
        odd_ends / n,
    ]


def features(text: str) -> Column:
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(x.as_py()) for x in texts], pa.list_(pa.float64()))

    return F.arrow_udf(of_batch, "array<double>")(F.col(text).cast("binary"))


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    priors: DataFrame  # host, path, n, total, prior, strength: a row for each part of a host
    base: float  # mean probability of all documents


def _expand(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, x[:, 1:] ** 2])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _probability(weights: tuple[float, ...]) -> Column:
    """The classifier's probability, from the column ``features``."""
    x = [F.get("features", i) for i in range(FEATURES)]
    logit = sum((c * F.lit(w) for c, w in zip(x + [c * c for c in x[1:]], weights)), F.lit(0.0))
    return F.lit(1.0) / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), logit))))


def _strength(groups: DataFrame, mean: Column, prior: Column) -> float:
    """How many documents a prior weighs, from how much groups of documents differ beyond chance."""
    chance = prior * (1 - prior)
    row = groups.agg(
        F.sum(F.col("n") * (mean - prior) ** 2).alias("spread"), F.sum(chance).alias("noise"), F.sum(F.col("n") * chance).alias("chance"), F.sum("n").alias("n")
    ).first()
    if not row["n"]:
        return STRONGEST
    between = max((row["spread"] - row["noise"]) / row["n"], 1e-12)
    return float(np.clip(row["chance"] / row["n"] / between - 1, WEAKEST, STRONGEST))


def fit_quality(rows: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit the classifier and the site levels.

    ``rows`` has ``doc_id``, ``host``, ``path`` and ``features`` for every document. The
    classifier learns from at most ``sample`` labelled documents, those with the smallest
    hashes of their ids; the site levels gather from all documents. Without labels of both
    kinds every document counts as good.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    taught = rows.join(F.broadcast(known), "doc_id").select("features", "quality").collect()
    if len({r["quality"] for r in taught}) == 2:
        x, y = np.array([r["features"] for r in taught]), np.array([r["quality"] for r in taught], float)
        weights = tuple(map(float, fit_logistic(_expand(x), y)))
    else:
        weights = (30.0, *[0.0] * (2 * FEATURES - 2))
    paths = stored(
        rows.withColumn("p", _probability(weights)).groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("total")), "site-quality"
    )
    every = paths.agg(F.sum("total") / F.sum("n")).first()[0]
    base = float(np.clip(0.5 if every is None else every, 1e-6, 1 - 1e-6))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    strength = _strength(hosts, F.col("total") / F.col("n"), F.lit(base))
    prior = (F.col("total") + strength * base) / (F.col("n") + strength)
    hosts = hosts.select(F.col("host").alias("of_host"), prior.alias("prior"))
    placed = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host"), "site-quality")
    strength = _strength(placed, F.col("total") / F.col("n"), F.col("prior"))
    return QualityModel(weights, placed.withColumn("strength", F.lit(strength)), base)


def score_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` with ``text_quality``, ``site_quality`` and ``quality``, all from 0 to 1.

    ``rows`` has ``host``, ``path`` and ``features``. A document's own text does not count
    among the evidence of its site. Null hosts and paths are sites like others.
    """
    logit = lambda p: F.log(p / (1 - p))
    bounded = lambda p: F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    sites = model.priors.withColumnsRenamed({"host": "site_host", "path": "site_path"})
    same = F.col("host").eqNullSafe(F.col("site_host")) & F.col("path").eqNullSafe(F.col("site_path"))
    own = F.col("text_quality")
    site = (F.col("total") - own + F.col("strength") * F.col("prior")) / (F.col("n") - 1 + F.col("strength"))
    combined = logit(bounded(own)) + logit(bounded(F.col("site_quality"))) - logit(F.lit(model.base))
    return (
        rows.withColumn("text_quality", _probability(model.weights))
        .join(sites, same, "left")
        .withColumn("site_quality", F.coalesce(site, F.lit(model.base)))
        .withColumn("quality", 1 / (1 + F.exp(-combined)))
        .drop(*sites.columns)
    )
