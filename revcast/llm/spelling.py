"""Groups of spelling variants: words one edit apart, found in a reduced alphabet.

Letters are hashed to a few symbols.  Words one edit apart are then at most one edit apart as well, and with so few
symbols all words within one edit of a reduced word can be listed.  The lists meet the reduced vocabulary in a join, and
the original spellings decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.shingles import mix
from revcast.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
SYMBOLS = 6
HELD_WORDS = 1 << 20
LISTED_AT_ONCE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(documents: DataFrame, text_col: str = "text", shortest: int = 6) -> DataFrame:
    """How often each word of ``shortest`` letters or more occurs: ``word, n``.  A to Z count as lower case."""
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def rows(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(map(itemgetter(0), runs.finditer((text.as_py() or "").encode().lower().decode())))
                if len(held) > HELD_WORDS:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    return documents.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _reduced(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The words in the reduced alphabet, some of one length at a time: (places in the list, symbols, sums, powers).

    A word's hash is the sum of its symbols, each times the power of its place; ``sums`` has it for each beginning.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    values = mix(np.arange(1, symbols + 1, dtype=np.uint64) * np.uint64(_BASE))
    for length in np.unique(lengths).tolist():
        powers = np.full(length + 1, _BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        places = np.flatnonzero(lengths == length)
        step = max(1, LISTED_AT_ONCE // (length + 1))
        for own in (places[i:i + step] for i in range(0, len(places), step)):
            letters = np.frombuffer("".join([words[i] for i in own]).encode("latin-1"), np.uint8).reshape(-1, length)
            reduced = values[letters % symbols]
            sums = np.zeros((len(own), length + 1), np.uint64)
            np.cumsum(reduced * powers[:-1], axis=1, out=sums[:, 1:])
            yield own, reduced, sums, powers


def neighbourhoods(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each reduced word and of all that one deleted, replaced or inserted symbol makes of it.

    Yields (places of the words in the list, hashes).  Each is given once for a word: of equal symbols in a row the
    first one is deleted, and no symbol is inserted behind an equal one.
    """
    values = mix(np.arange(1, symbols + 1, dtype=np.uint64) * np.uint64(_BASE))
    for own, reduced, sums, powers in _reduced(words, symbols):
        whole, changes = sums[:, -1], np.ones(sums.shape, bool)
        yield own, whole
        changes[:, 1:-1] = reduced[:, 1:] != reduced[:, :-1]
        row, at = np.nonzero(changes[:, :-1])
        yield own[row], sums[row, at] + (whole[row] - sums[row, at + 1]) * _BACK
        for symbol in values:
            row, at = np.nonzero(reduced != symbol)
            yield own[row], whole[row] + (symbol - reduced[row, at]) * powers[at]
            changes[:, 1:] = reduced != symbol
            row, at = np.nonzero(changes)
            yield own[row], sums[row, at] + symbol * powers[at] + (whole[row] - sums[row, at]) * np.uint64(_BASE)


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, each once: ``a, b``.

    ``vocabulary`` is a stored table ``id, word, n`` with distinct ids and words; ``a`` and ``b`` are structs of these.
    """
    @F.arrow_udf("bigint")
    def reduced(words: pa.Array) -> pa.Array:
        marks = np.zeros(len(words), np.uint64)
        for own, _, sums, _ in _reduced(words.to_pylist(), symbols):
            marks[own] = sums[:, -1]
        return pa.array(marks.view(np.int64))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for places, marks in neighbourhoods(batch.column(1).to_pylist(), symbols):
                yield pa.RecordBatch.from_arrays([pa.array(ids[places]), pa.array(marks.view(np.int64))], names=["low", "mark"])

    around = vocabulary.select("id", "word").mapInArrow(listed, "low bigint, mark bigint")
    met = around.join(vocabulary.select(F.col("id").alias("high"), reduced("word").alias("mark")), "mark").where("low < high")
    low, high = (vocabulary.select(F.col("id").alias(end), F.struct("id", "word", "n").alias(name)) for end, name in (("low", "a"), ("high", "b")))
    spelt = met.select("low", "high").join(low, "low").join(high, "high")
    return spelt.where(F.levenshtein("a.word", "b.word", 1) == 1).select("a", "b")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: ``word, root``.

    Each round doubles the steps taken.  A form is more frequent than its word by a fixed factor, so there are few.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(
    documents: DataFrame, text_col: str = "text", shortest: int = 6, fewest: int = 5, factor: int = 5, symbols: int = SYMBOLS,
) -> DataFrame:
    """Give every word of the corpus the spelling it is a variant of: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters (U+00C0 to U+00FF included) with ``shortest`` letters and ``fewest`` occurrences at
    least; only A to Z count as lower case.  ``n_near`` counts the words one inserted, deleted or replaced letter away.  The
    most frequent of these, of equals the first in code-point order, is the word's ``form`` if it occurs ``factor``
    times as often (2 at least).  ``root`` is the last form reached from the word, or the word itself.  Null and
    empty texts have no words; repeated rows count each time.  Without words the result is empty.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, or forms could go round in circles")
    counts = word_counts(documents, text_col, shortest).where(F.col("n") >= fewest)
    vocabulary = stored(counts.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "vocabulary")
    pairs = stored(near_words(vocabulary, symbols), "near-words")
    ends = pairs.select("a", "b").union(pairs.select("b", "a")).toDF("own", "near")
    best = F.min(F.struct(-F.col("near.n"), F.col("near.word"))).alias("best")
    near = ends.groupBy("own.id").agg(F.count("*").alias("n_near"), best)
    named = near.select("id", "n_near", F.col("best.word").alias("form"), (-F.col("best.col1")).alias("form_n"))
    enough = F.col("form_n") >= factor * F.col("n")
    words = vocabulary.join(named, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("form")).alias("form"), F.when(enough, F.col("form_n")).alias("form_n"),
    )
    words = stored(words, "spellings")
    roots = _roots(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
