"""SimHash fingerprints of texts, and groups of texts whose fingerprints differ in few bits.

All different fingerprints are compared, tile by tile, with exclusive-or and bit counts.  Two fingerprints can't differ
in fewer bits than their numbers of ones do, so tiles whose numbers are too far apart are never brought together.
Within a tile the same holds for smaller tiles and the ones in each quarter of a fingerprint, which leaves out most of
the rest.  The work still grows with the square of the number of different fingerprints, at well under a nanosecond a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.components import connected_components
from revcast.llm.storage import stored

SEED = 42
TILE_ROWS = 1 << 15
SMALL_TILE_ROWS = 256
HASHED_AT_ONCE = 1 << 16
#: A to Z in lower case, and every byte between words as a space.
_LETTERS = bytes(0x20 if 0x09 <= b <= 0x0D else b for b in bytes(range(256)).lower())


def simhash(text: bytes, width: int) -> int:
    """The fingerprint of one text: bit i is 1 if it is so in over half the hashes of its ``width``-word shingles."""
    text = text.translate(_LETTERS)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    text = text.strip(b" ")
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
    begins, ends = np.append(0, gaps + 1), np.append(gaps, len(text))
    width = min(width, len(begins))
    begins, ends = begins[:len(begins) - width + 1], ends[width - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(begins), HASHED_AT_ONCE):
        spans = zip(begins[at:at + HASHED_AT_ONCE].tolist(), ends[at:at + HASHED_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begins), bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column = "text", width: int = 4) -> Column:
    """The SimHash of a text as a 64-bit number; 0 if it is null or has no words."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash((t.as_py() or "").encode(), width) for t in texts], pa.int64())

    return of(text)


def joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups, each named by its smallest row, after the links between rows ``a`` and ``b`` have joined some."""
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (group != group[group]).any():
            group = group[group]
    return group


def near_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs of a fingerprint on the left and one on the right within ``radius`` bits connect."""
    def in_order(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ones = np.bitwise_count(marks.view(np.uint16)).reshape(-1, 4).astype(np.int16)
        order = np.lexsort(ones.T)
        starts = np.arange(0, len(marks), SMALL_TILE_ROWS)
        return marks[order], starts, np.minimum.reduceat(ones[order], starts), np.maximum.reduceat(ones[order], starts)

    (left, _, low, high), (right, starts, others_low, others_high) = in_order(left), in_order(right)
    marks, group = np.concatenate([left, right]), np.arange(len(left) + len(right))
    places = np.arange(len(right))
    for i, (least, most) in enumerate(zip(low, high)):
        apart = np.maximum(np.maximum(others_low - most, least - others_high), 0).sum(1)
        own = left[i * SMALL_TILE_ROWS:(i + 1) * SMALL_TILE_ROWS]
        close = places[np.repeat(apart <= radius, np.diff(np.append(starts, len(right))))]
        for at in range(0, len(close), 16 * SMALL_TILE_ROWS):
            some = close[at:at + 16 * SMALL_TILE_ROWS]
            a, b = np.nonzero(np.bitwise_count(own[:, None] ^ right[some][None]) <= radius)
            group = joined(group, a + i * SMALL_TILE_ROWS, some[b] + len(left))
    linked = np.flatnonzero(marks != marks[group])
    return marks[linked], marks[group[linked]]


def _near_pairs(marks: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (the distinct values of ``mark``) within ``radius`` bits."""
    counted = marks.select("mark", F.bit_count("mark").alias("ones"))
    parts = counted.groupBy("ones").agg(F.floor(F.count("*") / TILE_ROWS).alias("last"))  # 65 rows at most
    cut = counted.join(F.broadcast(parts), "ones").withColumn("part", F.pmod(F.xxhash64("mark"), F.col("last") + 1))
    tiles = stored(cut.groupBy("ones", "part").agg(F.collect_list("mark").alias("marks")), "tiles")

    names = tiles.select(F.struct("ones", "part").alias("one"))
    others = names.select(F.col("one").alias("other"), F.explode(F.sequence(F.col("one.ones") - radius, F.col("one.ones"))).alias("ones"))
    pairs = names.join(others, F.col("one.ones") == F.col("ones")).where("one.ones < other.ones or one.part <= other.part")
    sides = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("tile"))
    met = sides.join(tiles, (F.col("tile.ones") == tiles["ones"]) & (F.col("tile.part") == tiles["part"]))

    def compare(table: pa.Table) -> pa.Table:
        sides = [row.values.to_numpy().view(np.uint64) for row in table["marks"]]
        a, b = near_links(sides[0], sides[-1], radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    keys = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("one", "other") for name in ("ones", "part")]
    return met.select(*keys, "marks").groupBy("one_ones", "one_part", "other_ones", "other_part").applyInArrow(compare, "a bigint, b bigint")


def similar_fingerprints(
    documents: DataFrame, width: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Give every document its fingerprint and group: ``doc_id, fingerprint, component_id``.

    Documents link when their fingerprints differ in ``radius`` bits at most; ``component_id`` is the smallest id
    reachable by links, the document's own included.  Letters A to Z count as lower case, and words are joined by one
    space.  A text with fewer than ``width`` words has all of them as its one shingle.  Texts that are null or have no
    words have fingerprint 0 and link like any other.  Repeated rows are all returned.  Rows without an id link too, but
    lend no id to their group; it is null if no other row is in it.
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), fingerprint(text_col, width).alias("mark"))
    prints = stored(texts, "fingerprints")
    classes = stored(prints.groupBy("mark").agg(F.min("id").alias("first")), "fingerprint-classes")
    groups = connected_components(_near_pairs(classes, radius))
    rooted = classes.join(groups, F.col("mark") == F.col("node"), "left").select("mark", "first", F.coalesce("component", "mark").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("mark", "component_id")
    return prints.join(named, "mark").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id",
    )
