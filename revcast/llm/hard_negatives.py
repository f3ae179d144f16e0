"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Scores are exact inner products of whole numbers.  By Kronecker substitution several candidates' components are
biased to be positive and put into separate fields of one wide number, so that one multiplication by an anchor's
component serves all of them; the fields of the sums are the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.storage import stored

SCALE = 256
BLOCK_ROWS = 1 << 16
FEWEST_BLOCKS = 16
ANCHOR_ROWS = 1 << 14
SCORES_AT_ONCE = 1 << 22
WIDE_BITS = 53  # double precision holds whole numbers exactly up to here
LOWEST, HIGHEST = -(1 << 63) + 1, (1 << 63) - 1


class PackedVectors:
    """Rows of whole numbers, packed for inner products with any of ``anchors``.

    Numbers too large for double precision are computed with as Python's own, which are as wide as need be.
    """

    def __init__(self, rows: np.ndarray, anchors: np.ndarray):
        self.rows, self.size = len(rows), rows.shape[1]
        self.bias, self.anchor_bias = (int(max(0, -x.min(initial=0))) for x in (rows, anchors))
        most = self.size * (int(rows.max(initial=0)) + self.bias) * (int(anchors.max(initial=0)) + self.anchor_bias)
        self.width = max(1, most.bit_length())
        self.exact = self.width <= WIDE_BITS
        self.fields = WIDE_BITS // self.width if self.exact else 4
        rows = self.whole(rows)
        self.sums = rows.sum(1)
        spare = np.zeros((-len(rows) % self.fields, self.size), rows.dtype)
        parts = np.concatenate([rows + self.bias, spare]).reshape(-1, self.fields, self.size)
        self.wide = sum(parts[:, i] * (1 << self.width * i) for i in range(self.fields)).T

    def whole(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors as numbers of the kind used."""
        return vectors if self.exact else np.array([int(x) for x in vectors.ravel()], object).reshape(vectors.shape)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of each anchor with each row; one beyond 64 bits is the nearest number within."""
        anchors = self.whole(anchors)
        products = (anchors + self.anchor_bias) @ self.wide
        extra = self.bias * anchors.sum(1)[:, None] + self.anchor_bias * self.sums + self.size * self.bias * self.anchor_bias
        if self.exact:
            products, extra = products.astype(np.int64), extra.astype(np.int64)
        fields = [(products >> self.width * i) & ((1 << self.width) - 1) for i in range(self.fields)]
        return np.clip(np.stack(fields, 2).reshape(len(anchors), -1)[:, :self.rows] - extra, LOWEST, HIGHEST).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores in each row; ties go to the smaller column."""
    masked = np.where(allowed, scores, LOWEST - 1)
    at = max(0, masked.shape[1] - k)
    row, column = np.nonzero(allowed & (masked >= np.partition(masked, at, axis=1)[:, at, None]))
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _compare(known: DataFrame, anchors: DataFrame, search: Callable, found: str) -> DataFrame:
    """Bring each block of rows together with each group of anchors that have vectors of the same length.

    ``search`` gets (rows, anchors, scores, anchors' labels equal to the rows') for some anchors at a time and yields tables.
    """
    blocks = known.count() // BLOCK_ROWS + FEWEST_BLOCKS
    groups = anchors.count() // ANCHOR_ROWS + 1

    def meet(rows: pa.Table, asking: pa.Table) -> pa.Table:
        parts = [pa.table({name: pa.array([], pa.int64()) for name in found.split()[::2]})]
        if rows.num_rows and asking.num_rows:
            rows = rows.sort_by("id")
            vectors, wanted = (np.floor(np.array(t["vector"].combine_chunks().flatten()).reshape(t.num_rows, -1) * SCALE) for t in (rows, asking))
            packed = PackedVectors(vectors, wanted)
            labels = np.unique(np.concatenate([t["label"].to_numpy() for t in (rows, asking)]), return_inverse=True)[1]
            step = max(1, SCORES_AT_ONCE // rows.num_rows)
            for at in range(0, asking.num_rows, step):
                own = labels[rows.num_rows + at:][:step, None]
                parts += search(rows, asking.slice(at, step), packed.scores(wanted[at:at + step]), own == labels[:rows.num_rows])
        return pa.concat_tables(parts)

    place = F.xxhash64(F.lit("block"), "id")

    def each(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)).cast("array<bigint>"))

    left = known.withColumn("block", F.pmod(place, F.lit(blocks))).withColumn("group", each(groups))
    right = anchors.withColumn("group", F.pmod(place, F.lit(groups))).withColumn("block", each(blocks))
    keys = ("size", "block", "group")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, found)


def _first(found: DataFrame, keys: list[str], other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least: tuple[int, int] = (80, 100),
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Mine hard negatives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Each component x counts as floor(256 x), and a score is the inner product of these.  The rows for which ``anchor``
    holds are the anchors.  An anchor's positives are its ``positives`` highest scoring rows of the same label.  For each
    of them come the ``negatives`` highest scoring rows of other labels that score no more than it and at
    least ``least`` (numerator, denominator) of it.  Ties go to the smaller id.

    Rows without id or label, and those whose vector is null, empty or has a component that is null or not finite once scaled,
    take no part.  Vectors of different lengths are never compared.  Of rows with one id the smallest by label and
    vector counts.  All pairs of an anchor and a row are compared, in blocks, so the work grows with both numbers.
    """
    scaled = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & scaled & (F.size(vector_col) > 0))
    row = F.struct(F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), anchor.alias("anchor"))
    single = usable.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.min(row).alias("row"))
    known = stored(single.select("id", F.size("row.vector").alias("size"), "row.*"), "vectors")
    anchors, known = known.where("anchor").drop("anchor"), known.drop("anchor")

    def nearest(rows: pa.Table, asking: pa.Table, scores: np.ndarray, same: np.ndarray) -> Iterator[pa.Table]:
        ids, own = rows["id"].to_numpy(), asking["id"].to_numpy()
        a, b = best(scores, same & (own[:, None] != ids), positives)
        yield pa.table({"anchor_id": own[a], "positive_id": ids[b], "score": scores[a, b]})

    found = _compare(known, anchors, nearest, "anchor_id bigint, positive_id bigint, score bigint")
    near = stored(_first(found, ["anchor_id"], "positive_id", positives), "positives")

    def hard(rows: pa.Table, asking: pa.Table, scores: np.ndarray, same: np.ndarray) -> Iterator[pa.Table]:
        ids, own = rows["id"].to_numpy(), asking["id"].to_numpy()
        for place in range(positives):
            pairs = [p[place] if place < len(p) else None for p in asking["positives"].to_pylist()]
            there = np.array([p is not None for p in pairs])
            other = np.array([p["positive_id"] if p else 0 for p in pairs], np.int64)
            most = np.array([p["score"] if p else 0 for p in pairs], np.int64)
            fewest = np.array([-(-least[0] * int(s) // least[1]) for s in most], np.int64)
            a, b = best(scores, ~same & there[:, None] & (scores <= most[:, None]) & (scores >= fewest[:, None]), negatives)
            yield pa.table({"anchor_id": own[a], "positive_id": other[a], "positive_score": most[a], "negative_id": ids[b], "score": scores[a, b]})

    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    columns = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, score bigint"
    mined = stored(_compare(known, stored(anchors.join(lists, "id"), "anchors"), hard, columns), "negatives")
    ranked = _first(mined, ["anchor_id", "positive_id"], "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
