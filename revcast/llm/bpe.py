"""Byte-pair encoding by backtracking over longest matches, and decoding with an offset table.

A token sequence is the one that merging gives exactly when each two neighbours are: merging their joined bytes
leaves the two as they are.  So the encoder takes the longest token at each position, found by one pass of an
Aho-Corasick automaton, and steps back to a shorter token where two neighbours don't go together.  Positions from
which no sequence reaches the end are remembered, so every position is tried once.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level BPE cuts a text into pieces that are encoded one by one.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
REMEMBERED_PIECES = 75_000
REMEMBERED_PAIRS = 200_000


def _byte_letters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte: itself, or the next free one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens as bytes by id, the rank of each merge by its pair of ids, and added tokens that are never cut."""

    def __init__(self, tokens: list[bytes], merges: dict[tuple[int, int], int], added: dict[str, int]):
        self.tokens, self.merges, self.added = tokens, merges, added
        self.name = hashlib.sha256(repr((tokens, sorted(added.items()))).encode()).hexdigest()

    @classmethod
    def from_file(cls, path: str | None = None) -> Vocabulary:
        """Read a byte-level BPE file of the ``tokenizers`` library; by default ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
            stored = json.load(file)
        letters, ids = _byte_letters(), stored["model"]["vocab"]
        added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        tokens = [b""] * (1 + max([*ids.values(), *added.values()]))
        for token, number in ids.items():
            tokens[number] = bytes(letters[c] for c in token)
        for token, number in added.items():
            tokens[number] = token.encode()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        return cls(tokens, {(ids[a], ids[b]): ids[a + b] for a, b in pairs}, added)

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes in one run, and where each begins."""
        ends = np.cumsum([0, *map(len, self.tokens)])
        return np.frombuffer(b"".join(self.tokens), np.uint8), ends

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a token sequence."""
        data, begins = self.table
        lengths = begins[ids + 1] - begins[ids]
        shift = begins[ids] - np.cumsum(lengths) + lengths
        return data[np.arange(lengths.sum()) + np.repeat(shift, lengths)].tobytes()


class Coder:
    """Encodes with one vocabulary; built once in each Python worker.

    A merged token's id is its rank: what is merged earlier has the smaller one.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lengths = [len(t) for t in vocabulary.tokens]
        self.halves: dict[int, tuple[int, int]] = {}
        for pair, token in vocabulary.merges.items():
            self.halves.setdefault(token, pair)
        added = set(vocabulary.added.values())
        self.edges: dict[int, tuple[list[int], list[int]]] = {}
        self.number: dict[bytes, int] = {}
        for i in sorted(set(range(len(vocabulary.tokens))) - added, key=lambda i: self.lengths[i]):
            left, right = self.halves.get(i, (i, i))
            if left == right == i and self.lengths[i] == 1:
                self.edges[i] = [i], [i]
            elif left in self.edges and right in self.edges and self.first_across(left, right) == (left, right):
                self.edges[i] = [*self.edges[left][0], i], [*self.edges[right][1], i]
            else:
                continue  # merging never makes this token of its bytes
            self.number[vocabulary.tokens[i]] = i
        self.longest_within = ahocorasick.Automaton()
        for token, i in self.number.items():
            self.longest_within.add_word(token.decode("latin-1"), i)
        self.longest_within.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.shorter: dict[int, int] = {}
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        ranked = sorted(vocabulary.added, key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(map(regex.escape, ranked))})") if ranked else None

    def first_across(self, left: int, right: int) -> tuple[int, int] | None:
        """The first two parts that merging joins across the border of two tokens, if any.

        ``edges`` has the parts that stand at a token's left and right edge in turn while it is merged.  Of the two
        parts beside the border the one with the earlier next merge grows, unless they are merged with each other before.
        """
        ends, begins, i, j = self.edges[left][1], self.edges[right][0], 0, 0
        never = len(self.lengths)
        while True:
            across = self.vocabulary.merges.get((ends[i], begins[j]), never)
            end = ends[i + 1] if i + 1 < len(ends) else never
            begin = begins[j + 1] if j + 1 < len(begins) else never
            if across < end and across <= begin:
                return ends[i], begins[j]
            if end == begin == never:
                return None
            if end <= begin:
                i += 1
            else:
                j += 1

    def goes_with(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens beside each other."""
        pair = left << 32 | right
        fits = self.pairs.get(pair)
        if fits is None:
            if len(self.pairs) > REMEMBERED_PAIRS:
                self.pairs.clear()
            fits = self.pairs[pair] = self.first_across(left, right) is None
        return fits

    def next_shorter(self, token: int) -> int:
        """The longest token that begins this one, else -1."""
        found = self.shorter.get(token)
        if found is None:
            data = self.vocabulary.tokens[token]
            found = self.shorter[token] = next((self.number[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.number), -1)
        return found

    def encode_piece(self, data: bytes) -> list[int]:
        """The tokens of one piece."""
        whole = self.number.get(data)
        if whole is not None:
            return [whole]
        text, fits = data.decode("latin-1"), self.goes_with
        chosen = [token for _, token in self.longest_within.iter_long(text)]
        wrong = next((i for i, pair in enumerate(zip(chosen, chosen[1:]), 1) if not fits(*pair)), None)
        if wrong is None:
            return chosen
        lengths, closed = self.lengths, set()
        token = self.next_shorter(chosen[wrong])
        del chosen[wrong:]
        at = sum(lengths[t] for t in chosen)
        while True:
            while token < 0:
                closed.add(at)
                token = chosen.pop()
                at -= lengths[token]
                token = self.next_shorter(token)
            end = at + lengths[token]
            if end in closed or chosen and not fits(chosen[-1], token):
                token = self.next_shorter(token)
                continue
            chosen.append(token)
            at = end
            if at == len(data):
                return chosen
            token = next(self.longest_within.iter_long(text, at))[1]

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces not known yet; the ones unused for longest are forgotten."""
        if len(self.known) > REMEMBERED_PIECES:
            self.before, self.known = self.known, {}
        for piece in pieces.difference(self.known):
            self.known[piece] = self.before.get(piece) or array("i", self.encode_piece(piece.encode())).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        parts = []
        for i, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if i % 2:
                parts.append(array("i", [self.vocabulary.added[part]]).tobytes())
                continue
            pieces = PIECES.findall(part)
            self.learn(set(pieces))
            parts.extend(map(self.known.__getitem__, pieces))
        return np.frombuffer(b"".join(parts), np.int32)


_coders: dict[str, Coder] = {}


def _coder(vocabulary: Vocabulary) -> Coder:
    if vocabulary.name not in _coders:
        _coders[vocabulary.name] = Coder(vocabulary)
    return _coders[vocabulary.name]


def encode_text(vocabulary: Vocabulary, text: str | Column = "text") -> Column:
    """The token ids of a whole text as ``array<int>``; a null text encodes like an empty one, to no tokens."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(vocabulary)
        for texts in batches:
            ids = [coder.encode(t.as_py() or "") for t in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    return encode(text)


def decode_tokens(vocabulary: Vocabulary, tokens: str | Column = "tokens") -> Column:
    """The text of a token sequence; bytes that are no valid UTF-8 become U+FFFD, null gives an empty text."""

    @F.arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return pa.array([vocabulary.decode(s.values.to_numpy()).decode("utf-8", "replace") for s in sequences], pa.string())

    # The built-in around the tokens also keeps Spark from running the encoder again within the decoder's own chain.
    return decode(F.coalesce(tokens, F.array().cast("array<int>")))
