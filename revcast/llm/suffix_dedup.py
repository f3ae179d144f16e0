"""Removal of byte strings that an earlier document holds too, by sorting suffixes.

Texts are cut where the content says so: every string of ``LENGTH`` bytes belongs to the smallest ``GRAM``-byte hash
in it, wherever it occurs.  Strings with one such anchor form a piece and meet in one task.  Pieces that are the same
need no sorting.  The suffixes of those that differ are put in order by deep-shallow sorting, which brings equal
strings together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.shingles import SPACED, mix, slices
from revcast.llm.storage import stored

LENGTH = 50
GRAM = 24
SHALLOW = 8
_PLACE = np.uint64((1 << 28) - 1)
_BYTES = SPACED + np.arange(256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)


def pieces(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pieces of a slice of texts: (row, first string's start, number of strings, anchor's place, anchor's hash)."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),)
    grams = [_BYTES[data]]
    for size in (1, 2, 4, 8):
        last = grams[-1]
        grams.append(mix(last[:-size] * np.uint64(3) + last[size:]))
    hashes = mix(grams[4][:-8] * np.uint64(3) + grams[3][16:])
    lowest = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    for size in (1, 2, 4, 8, LENGTH - GRAM + 1 - 16):
        lowest = np.minimum(lowest[:-size], lowest[size:])
    anchors = (lowest & _PLACE).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = row[:len(anchors)] == row[LENGTH - 1:]
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (anchors[1:] != anchors[:-1]) | (row[1:len(anchors)] != row[:len(anchors) - 1])
    starts = np.flatnonzero(begins)
    totals = np.concatenate([[0], np.cumsum(whole)])
    counts = np.diff(np.append(totals[starts], totals[-1]))
    return row[starts], starts, counts, anchors[starts], hashes[anchors[starts]]


def _common(a: bytes, b: bytes, low: int) -> int:
    """How many bytes two different strings that share ``low`` have in common."""
    high = len(a)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle)
    return low


def _blind_trie(strings: list[tuple[bytes, object]], depth: int) -> Iterator[list[object]]:
    """Order strings that share ``depth`` bytes in a trie that stores only where they branch; yields equal ones together.

    A leaf is ``[-1, string, members]``, a branch ``[depth, children by byte, any string below]``.
    """
    root: list = [-1, strings[0][0], [strings[0][1]]]
    for string, member in strings[1:]:
        node, path = root, []
        while node[0] >= 0:  # looks only at the branching bytes
            path.append(node)
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        other = node[1]
        if string == other:
            node[2].append(member)
            continue
        common, leaf = _common(string, other, depth), [-1, string, [member]]
        above = next((n for n in path if n[0] >= common), node)
        if above[0] == common:
            above[1][string[common]] = leaf
        else:
            above[:] = [common, {other[common]: above[:], string[common]: leaf}, other]
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        if node[0] < 0:
            yield node[2]
        else:
            open_nodes += [child for _, child in sorted(node[1].items(), reverse=True)]


def sorted_groups(strings: list[tuple[bytes, object]], depth: int = 0) -> Iterator[list[object]]:
    """Deep-shallow sorting of (string, member) pairs: the members of equal strings together, in order.

    Multikey quicksort, four bytes at a time, goes down to ``SHALLOW`` bytes; what is still together goes into a trie.
    """
    waiting = [(strings, depth)]
    while waiting:
        strings, depth = waiting.pop()
        if len(strings) == 1:
            yield [strings[0][1]]
        elif depth >= SHALLOW:
            yield from _blind_trie(strings, depth)
        elif strings:
            end = depth + 4
            pivot = strings[len(strings) // 2][0][depth:end]
            less, same, more = [], [], []
            for pair in strings:
                part = pair[0][depth:end]
                (same if part == pivot else less if part < pivot else more).append(pair)
            waiting += [(more, depth), (same, end), (less, depth)]


def repeated_runs(contents: dict[bytes, tuple[int, int]]) -> Iterator[tuple[bytes, int, int]]:
    """Runs of strings that a piece with a smaller id has too: (piece, first string, end of the last one's bytes).

    ``contents`` has the smallest id of each piece and its anchor's place.  Equal strings hold the anchor at the same
    place, so only those are sorted together.
    """
    aligned, repeated = defaultdict(list), defaultdict(list)
    for content, (_, place) in contents.items():
        for i in range(len(content) - LENGTH + 1):
            aligned[place - i].append((content[i:i + LENGTH], (content, i)))
    for strings in aligned.values():
        for group in sorted_groups(strings) if len(strings) > 1 else ():
            if len(group) > 1:
                low = min(contents[c][0] for c, _ in group)
                for content, i in group:
                    if contents[content][0] > low:
                        repeated[content].append(i)
    for content, places in repeated.items():
        places.sort()
        begin = last = places[0]
        for i in places[1:]:
            if i > last + 1:
                yield content, begin, last + LENGTH
                begin = i
            last = i
        yield content, begin, last + LENGTH


def _rows(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(columns.values())], names=list(columns))


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The runs of equal values of an ordered array: (value, begin, end)."""
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
    yield from ((int(keys[a]), int(a), int(b)) for a, b in zip(begins, np.append(begins[1:], len(keys)) if len(keys) else []))


def _in_row(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes of keys together with their rows, to look keys up in the rows' own lists in one go."""
    return mix(keys.astype(np.uint64) + mix(rows.astype(np.uint64) + np.uint64(1)))


def _by_id(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row per id with its list of values; ``values`` may have several columns."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)])
    ends = np.append(begins, len(ids)) * (values.shape[1] if values.ndim > 1 else 1)
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel(), pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(ids[begins], pa.int64()), lists], names=["id", "found"])


def _pairs(ids: np.ndarray, anchors: np.ndarray) -> pa.RecordBatch:
    """One row per id and anchor, in order of ids, which a shuffle then packs well."""
    order = np.argsort(ids, kind="stable")
    return pa.RecordBatch.from_arrays([pa.array(ids[order], pa.int64()), pa.array(anchors[order], pa.int64())], names=["id", "anchor"])


PACKED = {"bucket": pa.int64(), "done": pa.bool_(), "ids": pa.binary(), "values": pa.binary(), "contents": pa.binary()}
PACKED_ROW = "bucket bigint, done boolean, ids binary, values binary, contents binary"
FOUND_ROW = "id bigint, found array<bigint>"


def _pack(bucket: np.ndarray, done: bool, ids: np.ndarray, values: np.ndarray, contents: list[bytes] | None = None) -> pa.RecordBatch:
    """Entries packed by bucket, so that a shuffle moves a few long rows.

    Entries that are done need not meet others.  They go by document, so those of a frequent passage spread over all tasks.
    """
    order = np.lexsort((ids, bucket))
    bucket, ids, values = bucket[order], ids[order], values[order]
    join = (lambda a, b: b"".join(contents[i] for i in order[a:b])) if contents else (lambda a, b: None)
    return _rows(PACKED, [(k, done, ids[a:b].tobytes(), values[a:b].tobytes(), join(a, b)) for k, a, b in _runs(bucket)])


def anchor_pairs(texts: DataFrame, bits: int) -> DataFrame:
    """The anchors of each text that another text has too: ``id, anchor``.

    An anchor that several texts of a batch have is settled there; one of them goes on to meet other batches, so a
    passage in a third of all texts stays a small group.  Anchors go back to their texts one a row: lists would be cut
    into more pieces the more tasks there are.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pairs = batch.column(0).to_numpy(), []
            for first, offsets, data in slices(batch.column(1)):
                row, _, _, _, anchors = pieces(offsets, data)
                pairs.append((anchors, ids[first + row]))
            anchors, own = (np.concatenate(p) for p in zip(*pairs)) if pairs else (np.empty(0, np.uint64), np.empty(0, np.int64))
            order = np.lexsort((own, anchors))
            anchors, own = anchors[order], own[order]
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (own[1:] != own[:-1]))[:len(own)]
            anchors, own = anchors[new], own[new]
            lead = np.append(True, anchors[1:] != anchors[:-1])[:len(own)]
            bucket, low = (anchors >> np.uint64(64 - bits)).astype(np.int64), anchors.astype(np.uint32)
            yield _pack(bucket[lead], False, own[lead], low[lead])
            several = ~lead
            several[:-1] |= ~lead[1:]
            own, bucket, low = own[several], bucket[several], low[several]
            yield _pack(own % (1 << bits), True, own, bucket << 32 | low)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for row in (r for b in batches for r in b.to_pylist()):
            own = np.frombuffer(row["ids"], np.int64)
            if row["done"]:
                yield _pairs(own, np.frombuffer(row["values"], np.int64))
            else:
                ids.append(own)
                keys.append(np.frombuffer(row["values"], np.uint32).astype(np.int64) | (row["bucket"] << 32))
        own, key = np.concatenate(ids), np.concatenate(keys)
        order = np.lexsort((own, key))
        own, key = own[order], key[order]
        same = (key[1:] == key[:-1]) & (own[1:] != own[:-1])
        yield _pairs(*(x[np.append(same, False) | np.append(False, same)] if len(x) else x for x in (own, key)))

    return texts.mapInArrow(gather, PACKED_ROW).repartition("bucket").mapInArrow(meet, "id bigint, anchor bigint")


def shared_anchors(texts: DataFrame, bits: int) -> DataFrame:
    """The ``anchor_pairs`` as one list a text: ``id, anchors``."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [[c.to_numpy() for c in b.columns] for b in batches]
        if pairs:
            yield _by_id(*(np.concatenate(c) for c in zip(*pairs)))

    return anchor_pairs(texts, bits).repartition("id").mapInArrow(lists, FOUND_ROW).withColumnRenamed("found", "anchors")


def repeated_spans(texts: DataFrame, anchors: DataFrame, bits: int) -> DataFrame:
    """The strings of each text that a text with a smaller id has: ``id, found`` with begins and ends in turn."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, known = batch.column(0).to_numpy(), batch.column(2)
            entries, numbers, same = [np.empty((0, 5), np.int64)], {}, []
            for first, offsets, data in slices(batch.column(1)):
                row, start, count, place, anchor = pieces(offsets, data)
                key = (anchor >> np.uint64(64 - bits)).astype(np.int64) << 32 | anchor.astype(np.uint32)
                lists = known.slice(first, len(offsets) - 1)
                shared = np.isin(_in_row(key, row), _in_row(lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())))
                row, start, count, place, key = (x[shared] for x in (row, start, count, place, key))
                entries.append(np.stack([key >> 32, ids[first + row], start - offsets[row], count, place - start], 1))
                data = data.tobytes()
                ends = start + count + LENGTH - 1
                same.append(np.array([numbers.setdefault(data[a:b], len(numbers)) for a, b in zip(start.tolist(), ends.tolist())], np.int64))
            table, contents = np.concatenate(entries), list(numbers)
            same = np.concatenate(same) if same else np.empty(0, np.int64)
            lowest = np.full(len(numbers), np.iinfo(np.int64).max)
            np.minimum.at(lowest, same, table[:, 1])
            later = table[:, 1] > lowest[same]
            for done in (False, True):
                chosen = table[later == done]
                yield _pack(chosen[:, 1] % (1 << bits) if done else chosen[:, 0], done, chosen[:, 1], chosen[:, 2:].astype(np.int32), None if done else [contents[i] for i in same[~later]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (dict(zip(PACKED, (v.as_py() for v in row))) for b in batches for row in zip(*b.columns))
        for _, bucket in groupby(rows, itemgetter("bucket")):
            yield from meet(bucket)

    def meet(bucket: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        held, groups = defaultdict(list), defaultdict(dict)
        for row in bucket:
            ids, values = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["values"], np.int32).reshape(-1, 3)
            if row["done"]:
                yield _by_id(ids, np.stack([values[:, 0], values[:, 0] + values[:, 1] + LENGTH - 1], 1).astype(np.int64))
                continue
            at, contents = 0, row["contents"]
            for own, (start, count, place) in zip(ids.tolist(), values.tolist()):
                content = contents[at:at + count + LENGTH - 1]
                at += len(content)
                held[content].append((own, start))
                group = groups[content[place:place + GRAM]]
                if content not in group or own < group[content][0]:
                    group[content] = own, place
        spans = [(own, start, start + len(c)) for c, e in held.items() if len(e) > 1 for low in (min(e)[0],) for own, start in e if own > low]
        for group in groups.values():
            for content, begin, end in repeated_runs(group) if len(group) > 1 else ():
                spans += [(own, start + begin, start + end) for own, start in held[content] if own == group[content][0]]
        table = np.array(spans, np.int64).reshape(-1, 3)
        yield _by_id(table[:, 0], table[:, 1:])

    met = texts.join(anchors, "id").select("id", "text", "anchors").mapInArrow(cut, PACKED_ROW)
    return met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, FOUND_ROW).groupBy("id").agg(F.flatten(F.collect_list("found")).alias("spans"))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a ``LENGTH``-byte string that also starts in a document with a smaller id.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the size of the text in UTF-8, the bytes removed, their runs,
    and the bytes that stay.  All strings are judged on the input, so overlapping ones all count.  A null text is an
    empty one.  Texts shorter than ``LENGTH``, and rows without an id, lose nothing; rows that share an id don't count
    as earlier than each other, and each loses what either of them has to lose at the same place.
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    named = texts.where("id is not null and text is not null")
    bits = max(8, (named.count() // 1000).bit_length())
    spans = stored(repeated_spans(named, stored(shared_anchors(named, bits), "anchors"), bits), "repeats")

    @F.arrow_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans):
            data, kept, at, runs = (text.as_py() or "").encode(), [], 0, 0
            for begin, end in sorted(own.values.to_numpy().reshape(-1, 2).tolist()) if own.is_valid else ():
                end = min(end, len(data))
                if begin > at or not runs:
                    kept.append(data[at:begin])
                    runs += begin < end
                at = max(at, end)
            kept = b"".join(kept) + data[at:]
            rows.append((len(data), len(data) - len(kept), runs, kept))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(spans.withColumnRenamed("id", "of"), F.col("id") == F.col("of"), "left")
    return joined.select(F.col("id").alias("doc_id"), remove("text", "spans").alias("rest")).select("doc_id", "rest.*")
