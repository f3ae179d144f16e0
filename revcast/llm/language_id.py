"""Language identification with error-correcting output codes.

Every language gets a codeword.  One linear classifier per bit predicts it from the text's letter trigrams, and the
codeword that the classifiers' margins violate least names the language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from revcast.llm.shingles import LETTERS, slices

UNKNOWN = "und"
TRIGRAMS = 1 << 12
_LETTER = re.compile(r"[^\W\d_]")


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to seven languages get the exhaustive code, with every way to split them in two.  More get random codewords
    of 12 bits per doubling, of which any two differ in about half the bits.
    """
    if languages <= 7:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return np.array([(splits >> i) % 2 * 2 - 1 for i in range(languages)], np.float32).reshape(languages, len(splits))
    bits = 12 * int(np.ceil(np.log2(languages)))
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (languages, bits))


def trigram_shares(texts: pa.Array):
    """For each slice of rows, the square roots of the shares of hashed letter trigrams: (first row, matrix)."""
    codes = (LETTERS >> np.uint64(32)).astype(np.uint32)
    for first, offsets, data in slices(texts):
        count = len(offsets) - 1
        letters = codes[data]
        grams = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA6B) + letters[2:] * np.uint32(0xC2B2AE35)
        grams = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - 12)
        shares = np.zeros((count, TRIGRAMS), np.float32)
        for row in range(count):
            own = grams[offsets[row]:max(offsets[row], offsets[row + 1] - 2)]
            if len(own):
                shares[row] = np.bincount(own, minlength=TRIGRAMS)
                shares[row] /= len(own)
        yield first, np.sqrt(shares)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and the weights and bias of each bit's classifier."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Loss-weighted decoding: (language number, score, lead over the runner-up) of each row of margins."""
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(2)
        likely = np.exp(losses.min(1, keepdims=True) - losses)
        likely /= likely.sum(1, keepdims=True)
        ordered = np.sort(likely, axis=1)
        lead = ordered[:, -1] - (ordered[:, -2] if likely.shape[1] > 1 else 0)
        return likely.argmax(1), likely.max(1), lead


def train(languages: list[str], shares: np.ndarray, answers: np.ndarray, steps: int = 200) -> LanguageModel:
    """Fit all bits' logistic classifiers together, each language weighing the same."""
    codes = codewords(len(languages))
    targets = (codes[answers] + 1) / 2
    weight = (1 / np.maximum(1, np.bincount(answers, minlength=len(languages))))[answers, None].astype(np.float32)
    weight /= max(1, weight.sum())
    weights, bias = np.zeros((shares.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    pace, pace_bias = np.zeros_like(weights), np.zeros_like(bias)
    weight = weight / max(float(weight.sum()), 1e-9)
    for _ in range(steps):
        miss = (1 / (1 + np.exp(-np.clip(shares @ weights + bias, -50, 50))) - targets) * weight
        pace = 0.9 * pace + shares.T @ miss
        pace_bias = 0.9 * pace_bias + miss.sum(0)
        weights, bias = weights - 4 * pace, bias - 4 * pace_bias
    return LanguageModel(languages, codes, weights, bias)


@F.arrow_udf(ArrayType(FloatType()))
def _shares(texts: pa.Array) -> pa.Array:
    rows = [row for _, part in trigram_shares(texts) for row in part]
    return pa.array(rows, pa.list_(pa.float32()))


def fit_languages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = 1200,
) -> LanguageModel:
    """Learn from the rows of ``documents`` that have a language and a text.

    About ``max_rows`` rows are learnt from, the same number for each language as far as it has them, chosen by a
    hash of their id.
    """
    known = documents.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}  # one row per language
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], codewords(0), np.zeros((TRIGRAMS, 0), np.float32), np.zeros(0, np.float32))
    each = max(1, max_rows // len(languages))
    place = F.pmod(F.xxhash64(F.lit("language"), F.col(id_col)), F.lit(1 << 32))
    limits = F.create_map(*(x for lang in languages for x in (F.lit(lang), F.lit(int(min(1.0, each / counts[lang]) * (1 << 32))))))
    chosen = known.where(place < F.element_at(limits, F.col(lang_col)))
    rows = chosen.select(F.col(lang_col).alias("lang"), _shares(text_col).alias("shares")).toArrow()
    if not rows.num_rows:
        return train(languages, np.zeros((0, TRIGRAMS), np.float32), np.zeros(0, np.int64))
    shares = np.concatenate([chunk.flatten().to_numpy() for chunk in rows["shares"].chunks]).reshape(-1, TRIGRAMS)
    number = {lang: i for i, lang in enumerate(languages)}
    return train(languages, shares, np.array([number[lang] for lang in rows["lang"].to_pylist()]))


def predicted_language(model: LanguageModel, text: str | Column = "text", unsure_below: float = 0.2) -> Column:
    """``struct(lang, score, ambiguous)`` of a whole text.

    ``score`` is the language's share of the decoded evidence; ``ambiguous`` marks texts whose runner-up comes within
    ``unsure_below`` of it.  A null text, one without a letter, or a model without languages gives ``und`` and 0.
    """

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores, unsure = [], [], []
        for first, shares in trigram_shares(texts):
            best, score, lead = model.decode(shares @ model.weights + model.bias) if model.languages else ([0] * len(shares),) * 3
            for i in range(len(shares)):
                known = bool(model.languages) and _LETTER.search(texts[first + i].as_py() or "") is not None
                langs.append(model.languages[best[i]] if known else UNKNOWN)
                scores.append(float(score[i]) if known else 0.0)
                unsure.append(not known or bool(lead[i] < unsure_below))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())], names=["lang", "score", "ambiguous"])

    return predict(text)
