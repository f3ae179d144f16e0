"""Exact deduplication with a cuckoo-filter index of live text digests.

Texts are equal when they are identical after lower-casing A to Z.  Of equal texts the row with the largest id
stays.  Each task first reduces its own rows through an index, so a text that makes up a third of the corpus
reaches the shuffle as one entry per task; the shuffled entries are reduced by a second index per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from revcast.llm.storage import stored

SLOTS = 4
MAX_MOVES = 64
ENTRY = "digest binary, keep_id bigint, group_size bigint"


class CuckooIndex:
    """Digests in buckets of four slots, each digest in one of two buckets, found by a 32-bit fingerprint.

    The fingerprint says that a digest may be present; the full digest stored in the slot confirms it, so answers
    are exact.  When an insertion finds no free slot after ``MAX_MOVES`` moves, the index doubles its buckets and
    places the stored digests anew.
    """

    def __init__(self, buckets: int = 1024):
        self.size = 0
        self._resize(buckets)

    def _resize(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints: list[list[int]] = [[] for _ in range(buckets)]
        self._stored: list[list[tuple[bytes, object]]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:4], "little")
        home = int.from_bytes(digest[4:12], "little") & self._mask
        return mark, home, self._other(home, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995 + 1) & self._mask)

    def _find(self, digest: bytes) -> tuple[int, int] | None:
        mark, home, other = self._places(digest)
        for bucket in (home, other):
            if mark in self._prints[bucket]:
                for slot, (held, _) in enumerate(self._stored[bucket]):
                    if held == digest:
                        return bucket, slot
        return None

    def get(self, digest: bytes) -> object | None:
        """The value stored with a live digest, else None."""
        place = self._find(digest)
        return self._stored[place[0]][place[1]][1] if place else None

    def delete(self, digest: bytes) -> object | None:
        """Remove a live digest and return its value; None when it isn't there."""
        place = self._find(digest)
        if not place:
            return None
        bucket, slot = place
        self.size -= 1
        self._prints[bucket].pop(slot)
        return self._stored[bucket].pop(slot)[1]

    def insert(self, digest: bytes, value: object) -> None:
        """Add a digest that isn't live."""
        self.size += 1
        entry = (digest, value)
        mark, bucket, other = self._places(digest)
        if len(self._prints[other]) < len(self._prints[bucket]):
            bucket = other
        for move in range(MAX_MOVES):
            if len(self._prints[bucket]) < SLOTS:
                self._prints[bucket].append(mark)
                self._stored[bucket].append(entry)
                return
            self._prints[bucket].append(mark)
            self._stored[bucket].append(entry)
            mark, entry = self._prints[bucket].pop(move % SLOTS), self._stored[bucket].pop(move % SLOTS)
            bucket = self._other(bucket, mark)
        held = [entry, *self.items()]
        self._resize(2 * (self._mask + 1))
        self.size = 0
        for digest, value in held:
            self.insert(digest, value)

    def items(self) -> Iterator[tuple[bytes, object]]:
        for bucket in self._stored:
            yield from bucket


def _later(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each digest of the task: a newer row takes the place of the one held before."""
    index = CuckooIndex()
    for batch in batches:
        for digest, keep, size in zip(*(batch.column(i).to_pylist() for i in range(3))):
            held = index.delete(digest)
            index.insert(digest, (_later(held[0], keep), held[1] + size) if held else (keep, size))
    entries = list(index.items())
    for start in range(0, len(entries), 50_000):
        part = entries[start:start + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([d for d, _ in part], pa.binary()), pa.array([v[0] for _, v in part], pa.int64()), pa.array([v[1] for _, v in part], pa.int64())],
            names=["digest", "keep_id", "group_size"],
        )


@F.arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text in UTF-8 after lower-casing A to Z; null counts as empty."""
    return pa.array((hashlib.sha256((t.as_py() or "").encode().lower()).digest() for t in texts), pa.binary())


def copy_groups(documents: DataFrame, id_col: str = "doc_id", text: str | Column = "text") -> DataFrame:
    """Describe every row's group of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest id of the group and ``kept`` marks its row.  Rows that repeat that id are all marked,
    as they are the same document.  A null id ranks below every other; a null text equals an empty one.  Other
    columns of ``documents`` are not read.  An empty table gives an empty result.
    """
    rows = stored(documents.select(F.col(id_col).cast("bigint").alias("doc_id"), text_digest(text).alias("digest")), "digests")
    own = rows.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    groups = own.mapInArrow(_reduce, ENTRY).repartition("digest").mapInArrow(_reduce, ENTRY)
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
