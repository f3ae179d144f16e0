"""Approximate nearest neighbours by largest inner product, with a permutation index.

A vector is represented by its nearest pivots in order.  Each block of vectors keeps an inverted file per pivot with
the vectors that name it and its place in their order.  A query adds up the files of its own pivots, which ranks the
block by Spearman's footrule distance between the orders, and the best share of it is compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.storage import stored

BLOCK_ROWS = 4096
QUERY_ROWS = 32_768
FOUND = "query_id bigint, vec_id bigint, score double"


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class PermutationIndex:
    """The inverted files of one block; rows are in order of their ids."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, order: int):
        self.vectors, self.pivots, self.order = vectors, pivots, min(order, len(pivots))
        nearest = self.nearest_pivots(vectors)
        places = np.argsort(nearest, axis=None, kind="stable")
        bounds = np.searchsorted(nearest.ravel()[places], np.arange(len(pivots) + 1))
        rows, places = np.divmod(places, self.order)
        self.files = [(rows[a:b], places[a:b]) for a, b in zip(bounds, bounds[1:])]

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        """The numbers of each vector's nearest pivots, nearest first."""
        return np.argsort(-(_unit(vectors) @ self.pivots.T), axis=1, kind="stable")[:, :self.order]

    def search(self, queries: np.ndarray, skip: np.ndarray, k: int, share: float):
        """For each query the rows and scores of its ``k`` nearest but ``skip``, among the ``share`` ranked first."""
        reranked = min(len(self.vectors), max(40 * k, int(share * len(self.vectors))))
        for query, own, pivots in zip(queries, skip, self.nearest_pivots(queries)):
            # The footrule distance is a constant minus twice this sum over the pivots that both orders name.
            common = np.zeros(len(self.vectors), np.int32)
            for place, pivot in enumerate(pivots):
                rows, places = self.files[pivot]
                common[rows] += self.order - np.maximum(places, place).astype(np.int32)
            first = np.sort(np.argsort(-common, kind="stable")[:reranked])
            first = first[first != own]
            scores = (self.vectors[first] * query).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[:k]
            yield first[best], scores[best]


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has no null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    pivots: int = 256, order: int = 32, share: float = 0.25,
) -> DataFrame:
    """Find the ``k`` nearest of ``vectors`` for each of ``queries``: ``query_id, rank, vec_id, score``.

    ``score`` is the inner product in double precision; ties go to the smaller id.  A query is never its own
    neighbour.  The pivots are ``pivots`` distinct vectors chosen by hash; every vector is indexed by its ``order``
    nearest ones.  In each block the ``share`` of vectors ranked first, and 40 ``k`` at least, is compared exactly.
    Vectors that are null, zero, not finite or of another length than most take no part; an empty table gives an empty
    result.  Blocks of both sides have a bounded number of rows, whatever the number of equal vectors.
    """
    def table(df: DataFrame) -> DataFrame:
        return df.where(usable(vector_col)).select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))

    known = table(vectors)
    commonest = known.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, rows = commonest or (0, 0)
    known, asked = (df.where(F.size("vector") == size) for df in (known, table(queries)))
    chosen = [r.vector for r in known.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(pivots).collect()]
    base = _unit(np.array(chosen, np.float64)) if chosen else np.empty((0, 1))
    blocks, groups = rows // BLOCK_ROWS + 1, asked.count() // QUERY_ROWS + 1

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if own.num_rows and asking.num_rows:
            ids = own["id"].to_numpy()
            by_id = np.argsort(ids, kind="stable")
            ids = ids[by_id]
            index = PermutationIndex(_matrix(own["vector"], size)[by_id], base, order)
            query_ids = asking["id"].to_numpy()
            at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
            skip = np.where(ids[at] == query_ids, at, -1)
            for query, (rows, scores) in zip(query_ids, index.search(_matrix(asking["vector"], size), skip, k, share)):
                for column, values in zip(found, (np.full(len(rows), query), ids[rows], scores)):
                    column.append(values)
        columns = [np.concatenate(c) if c else np.empty(0) for c in found]
        return pa.table({"query_id": pa.array(columns[0].astype(np.int64)), "vec_id": pa.array(columns[1].astype(np.int64)), "score": pa.array(columns[2].astype(np.float64))})

    place = F.xxhash64(F.lit("block"), "id")
    left = known.withColumn("block", F.pmod(place, F.lit(blocks))).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>")))
    right = asked.withColumn("group", F.pmod(place, F.lit(groups))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    found = stored(left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, FOUND), "neighbours")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]).reshape(-1, size)
