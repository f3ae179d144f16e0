"""Word and word-shingle hashes of Arrow string columns, vectorised over whole texts.

A word is a run of bytes outside space and ``\\t`` to ``\\r``; the letters A to Z count as lower case.  Texts are
hashed in slices of a bounded number of bytes, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(between: list[int]) -> np.ndarray:
    """A fixed random value for each byte; 0 for those ``between`` words, the same for both cases of A to Z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[between] = 0
    return values


SPACED = _byte_values([0x20, *range(0x09, 0x0E)])
#: Words of ASCII letters and all other characters beyond ASCII, without digits and punctuation.
LETTERS = _byte_values([b for b in range(128) if not chr(b).isalpha()])
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < size:
        size = max(size, SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, row offsets, bytes), each near ``limit`` bytes or one row."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_hashes(offsets: np.ndarray, data: np.ndarray, alphabet: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a slice: (hashes, byte position of each word, index of each row's first word plus the end)."""
    values = alphabet[data]
    solid = values != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), starts, bounds
    up, down = _power_table(len(data))
    values *= up[:len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts]), starts, bounds


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``width``-word shingles.

    A row with fewer words has its whole word sequence as its one shingle; a row without words has none.
    """
    for _, offsets, data in slices(texts):
        words, _, bounds = word_hashes(offsets, data)
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            rolled = mix(rolled + words[i:len(words) - width + 1 + i] + np.uint64(i + 1)) if len(rolled) else rolled
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - begin >= width:
                yield np.unique(rolled[begin:end - width + 1])
            elif end > begin:
                whole = np.uint64(end - begin)
                with np.errstate(over="ignore"):
                    for word in words[begin:end]:
                        whole = mix(np.array([whole * np.uint64(_BASE) + word]))[0]
                yield np.array([whole], np.uint64)
            else:
                yield words[:0]
