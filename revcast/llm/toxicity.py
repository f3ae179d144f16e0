"""Toxicity scores from non-negative positive-unlabelled learning.

The classifier sees only confirmed toxic texts and unlabelled ones, some of which are toxic too.  Its risk estimate
takes the expected share of toxic texts out of the unlabelled part and never lets that part fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from revcast.llm.shingles import LETTERS, mix, slices, word_hashes

STEM_BYTES = 5


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of each text's words and word beginnings: (first row, rows, row of each feature, features)."""
    for first, offsets, data in slices(texts):
        words, starts, bounds = word_hashes(offsets, data, LETTERS)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        values = np.append(LETTERS[data], np.zeros(STEM_BYTES, np.uint64))
        ends = np.repeat(offsets[1:], np.diff(bounds))
        stem, whole = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
        for i in range(STEM_BYTES):
            letter = np.where(starts + i < ends, values[starts + i], np.uint64(0))
            whole &= letter != 0
            stem = mix(stem + letter + np.uint64(i + 1))
        yield first, len(offsets) - 1, np.concatenate([rows, rows[whole]]), np.concatenate([words, stem[whole]])


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the presence of chosen features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def presence(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Each text's distinct chosen features: (first row, rows, row, feature number)."""
        likely = np.zeros(1 << 16, bool)
        likely[self.features >> np.uint64(48)] = True
        for first, count, rows, found in text_features(texts):
            near = likely[found >> np.uint64(48)]
            rows, found = rows[near], found[near]
            at = np.minimum(np.searchsorted(self.features, found), max(0, len(self.features) - 1))
            same = self.features[at] == found if len(self.features) else np.zeros(len(found), bool)
            pairs = np.unique(rows[same] * len(self.features) + at[same])
            yield first, count, *np.divmod(pairs, max(1, len(self.features)))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        sums = np.full(len(texts), self.bias)
        for first, count, rows, at in self.presence(texts):
            sums[first:first + count] += np.bincount(rows, self.weights[at], count)
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def _choose_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, limit: int) -> np.ndarray:
    """Features of one toxic text in a hundred, three at least, that are far more frequent there than chance allows.

    The rate among clean texts is that of the unlabelled ones without their expected toxic share.  A feature's count
    has to exceed what that rate predicts by eight standard deviations, which keeps rare words out of small samples.
    """
    found, counts = np.unique(np.concatenate(toxic), return_counts=True)
    common = counts >= max(3, len(toxic) / 100)
    found, rate = found[common], counts[common] / len(toxic)
    elsewhere, others = np.unique(np.concatenate([*unlabelled, np.zeros(1, np.uint64)]), return_counts=True)
    at = np.minimum(np.searchsorted(elsewhere, found), len(elsewhere) - 1)
    clean = (np.where(elsewhere[at] == found, others[at], 0) / len(unlabelled) - prior * rate) / (1 - prior)
    expected = np.maximum(clean, 0) * len(toxic) + len(toxic) / len(unlabelled)
    chosen = np.flatnonzero((clean <= rate / 10) & (rate * len(toxic) - expected >= 8 * np.sqrt(expected)))
    return np.sort(found[chosen[np.argsort(-rate[chosen], kind="stable")[:limit]]])


def _matrix(texts: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.array([np.isin(features, t) for t in texts], np.float32).reshape(len(texts), len(features))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, features: int = 512, steps: int = 300) -> ToxicityModel:
    """Fit the classifier by gradient descent, scaled per weight, on the corrected risk.

    ``toxic`` and ``unlabelled`` hold each text's distinct features; ``prior`` is the share of toxic texts.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    if not toxic or not unlabelled:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(prior / (1 - prior))))
    chosen = _choose_features(toxic, unlabelled, prior, features)
    positive, rest = _matrix(toxic, chosen), _matrix(unlabelled, chosen)
    weights, bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    pace, spread = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for _ in range(steps):
        p, u = (1 / (1 + np.exp(-np.clip(x @ weights + bias, -50, 50))) for x in (positive, rest))
        # With the logistic loss, -log(1-s) is a text's loss as a clean one and -log(s) as a toxic one.
        clean_risk = np.mean(-np.log1p(-np.minimum(u, 1 - 1e-12))) - prior * np.mean(-np.log1p(-np.minimum(p, 1 - 1e-12)))
        as_clean = (u / len(u), -prior * p / len(p))
        if clean_risk >= 0:
            on_rest, on_toxic = as_clean[0], as_clean[1] + prior * (p - 1) / len(p)
        else:
            on_rest, on_toxic = -as_clean[0], -as_clean[1]
        slope = np.append(positive.T @ on_toxic + rest.T @ on_rest + 1e-5 * weights, on_toxic.sum() + on_rest.sum())
        pace, spread = 0.9 * pace + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        step = 0.05 * pace / (np.sqrt(spread) + 1e-8)
        weights, bias = weights - step[:-1], bias - step[-1]
    return ToxicityModel(chosen, weights, bias)


@F.arrow_udf(ArrayType(LongType()))
def _feature_sets(texts: pa.Array) -> pa.Array:
    sets = []
    for _, count, rows, found in text_features(texts):
        order = np.argsort(rows, kind="stable")
        parts = np.split(found[order].view(np.int64), np.cumsum(np.bincount(rows, minlength=count))[:-1])
        sets += [np.unique(part) for part in parts]
    return pa.array(sets, pa.list_(pa.int64()))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_toxic: int = 3000, max_unlabelled: int = 9000,
) -> ToxicityModel:
    """Learn from ``labels`` (id and 1 for toxic) and the texts of ``documents``.

    At most ``max_toxic`` toxic texts and ``max_unlabelled`` others are learnt from, chosen by a hash of their id.
    The class prior is the share of 1 among all labels.  Labels without a text and null labels don't count; without
    toxic texts every text scores the prior.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = F.xxhash64(F.lit("toxicity"), "id")
    toxic = known.where("toxic = 1").select("id", F.lit(True).alias("toxic")).orderBy(order, "id").limit(max_toxic)
    others = texts.select("id", F.lit(False).alias("toxic")).orderBy(order, "id").limit(max_unlabelled)
    chosen = texts.join(F.broadcast(toxic.unionByName(others)), "id")  # at most max_toxic + max_unlabelled ids
    rows = chosen.select("toxic", _feature_sets("text").alias("found")).toArrow()
    marks, found = rows["toxic"].to_pylist(), rows["found"].combine_chunks()
    found = pa.concat_arrays(found.chunks) if isinstance(found, pa.ChunkedArray) else found
    sets = [np.asarray(x.values.to_numpy()).view(np.uint64) for x in found]
    return train([s for s, t in zip(sets, marks) if t], [s for s, t in zip(sets, marks) if not t], prior)


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """The probability that a text is toxic; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)
