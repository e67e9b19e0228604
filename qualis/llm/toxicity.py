"""Toxic-text classifier learned from confirmed examples and unlabelled text.

Confirmed toxic texts are few and the rest are unlabelled, not known to be
clean. The classifiers therefore minimise the non-negative positive-unlabelled
risk: the unlabelled texts count as clean, less the share of toxic ones among
them (the class prior), and that difference may not fall below zero.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.llm.text import blocks, letter_words, utf8

#: Classifiers whose weights are averaged, and the most texts of either kind that each learns from.
MODELS, MOST_TOXIC, MOST_UNLABELLED = 3, 2_000, 10_000
#: Features that a classifier weighs at most, and by how many standard errors toxic texts must have each more often.
FEATURES, LEAST_EXCESS = 1_000, 4.0
ROUNDS, STEP, DECAY = 300, 0.05, 1e-4
#: Texts with more features than this count each one for less, so that the few
#: that any long text has by chance don't add up.
USUAL = 400


def features(text: bytes) -> set[bytes]:
    """The distinct words of a text and how they begin, so that inflected forms count together."""
    words = set(letter_words(text))
    return words | {w[:4] + b"-" for w in words if len(w) > 4} | {w[:5] + b"-" for w in words if len(w) > 5}


def share(found: set[bytes]) -> float:
    """What each of a text's features counts for."""
    return min(1.0, (USUAL / max(1, len(found))) ** 0.5)


def telling(toxic: list[bytes], unlabelled: list[bytes]) -> list[bytes]:
    """The features that toxic texts have far more often than chance explains."""
    inside = Counter(chain.from_iterable(map(features, toxic)))
    outside = Counter(f for text in unlabelled for f in features(text) & inside.keys())
    n, m = max(1, len(toxic)), max(1, len(unlabelled))

    def excess(feature: bytes) -> float:
        rate = (inside[feature] + outside[feature] + 1) / (n + m + 2)
        return (inside[feature] / n - outside[feature] / m) / (rate * (1 - rate) * (1 / n + 1 / m)) ** 0.5

    scored = ((excess(f), f) for f in inside)
    return [f for _, f in sorted(((e, f) for e, f in scored if e > LEAST_EXCESS), reverse=True)[:FEATURES]]


def fit(toxic: list[bytes], unlabelled: list[bytes], prior: float) -> dict[bytes, float]:
    """Weights of a logistic classifier; that of the empty feature is its offset."""
    names = telling(toxic, unlabelled)
    number = {name: i for i, name in enumerate(names)}
    found, counts = [], []
    for text in toxic + unlabelled:
        all_features = features(text)
        found.append([number[f] for f in all_features & number.keys()])
        counts.append(share(all_features))
    row = np.repeat(np.arange(len(found)), list(map(len, found)))
    count = np.array(counts)[row]
    column = np.array([i for text in found for i in text], np.int64)
    positive = np.arange(len(found)) < len(toxic)
    weight = np.where(positive, prior / max(1, len(toxic)), 1 / max(1, len(unlabelled)))
    weights = np.append(np.zeros(len(names)), np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, ROUNDS + 1):
        z = weights[-1] + np.bincount(row, weights[column] * count, len(found))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z) * weight
        # Each text's slope in the risk of the clean part; if that is negative, it is driven back up.
        slope = np.where(positive, -p, p) * weight
        if as_clean[~positive].sum() >= as_clean[positive].sum():
            slope += np.where(positive, p - 1, 0) * weight
        else:
            slope = -slope
        gradient = np.append(np.bincount(column, slope[row] * count, len(names)) + DECAY * weights[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights = weights - STEP * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return dict(zip([*names, b""], weights.tolist(), strict=True))


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> dict[bytes, float]:
    """Weights learned from the documents that ``labels`` marks toxic (1) and
    from unlabelled ones: a sample of all ``docs``, whatever their labels.

    The class prior is the share of toxic rows among the labelled ones. Each
    classifier is trained in one task on a sample bounded by ``MOST_TOXIC`` and
    ``MOST_UNLABELLED``; only ids are sorted to draw it. Without toxic labels or
    documents, no text is held to be toxic. NULL labels and ids are ignored."""
    ids = docs.select(F.col(id).alias("sampled")).where("sampled IS NOT NULL")
    known = labels.select(F.col(id).alias("sampled"), F.col(label).cast("int").alias("toxic")).dropna()
    prior = float(np.clip(known.join(ids, "sampled", "left_semi").agg(F.avg("toxic")).first()[0] or 0, 0.001, 0.5))

    def draw(rows: DataFrame, toxic: bool, model: int, most: int) -> DataFrame:
        sample = rows.select("sampled").orderBy(F.xxhash64("sampled", F.lit(model)), "sampled").limit(most)
        return sample.select("sampled", F.lit(toxic).alias("positive"), F.lit(model).alias("model"))

    toxic = known.where("toxic = 1").join(ids, "sampled", "left_semi")
    drawn = [d for m in range(MODELS) for d in (draw(toxic, True, m, MOST_TOXIC), draw(ids, False, m, MOST_UNLABELLED))]
    sample = F.broadcast(reduce(DataFrame.unionAll, drawn))  # no more ids than the bounds allow

    def classifier(texts: pd.DataFrame) -> pd.DataFrame:
        weights = fit(texts["body"][texts["positive"]].tolist(), texts["body"][~texts["positive"]].tolist(), prior)
        return pd.DataFrame({"feature": weights.keys(), "weight": weights.values()})

    texts = docs.select(F.col(id).alias("sampled"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body")).join(sample, "sampled")
    fitted = texts.select("model", "positive", "body").groupBy("model").applyInPandas(classifier, "feature binary, weight double")
    weights = {bytes(r.feature): r.weight for r in fitted.groupBy("feature").agg((F.sum("weight") / MODELS).alias("weight")).collect()}
    return weights or {b"": float(np.log(prior / (1 - prior)))}


def score(text: Column | str, weights: dict[bytes, float]) -> Column:
    """How likely a text is toxic (0 to 1), from its words alone. NULL and
    empty texts get the score of a text without any telling word."""

    @F.arrow_udf("double")
    def toxic(column: pa.Array) -> pa.Array:
        telling = weights.keys() - {b""}
        found = (features(data) for block in blocks(column) for data in utf8(block))
        z = [weights[b""] + share(names) * sum(map(weights.__getitem__, names & telling)) for names in found]
        return pa.array(1 / (1 + np.exp(-np.array(z))), pa.float64())

    return toxic(text)
