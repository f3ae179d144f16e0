"""Groups of near-duplicate texts: a Jaccard join of word-shingle sets with adaptive multi-match prefixes.

Two sets that overlap enough share a token among the first few of each, if both are put in the same order, rare tokens
first.  A prefix that is longer by some tokens has to share as many more.  Each document picks the length at which
its expected candidates cost least: documents full of common tokens ask for several matches, others for one.

Candidates meet at a hub, the most typical document that holds one of their prefix tokens, in blocks of bounded size.
Their prefixes and sizes are compared first, and only texts that may link there follow for the exact comparison.  Where
more than a block meets, all are compared with the hub first, and only texts that this doesn't link go on to meet the
others.  Only links enough to connect a block leave it, so a large group of copies never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.components import connected_components
from revcast.llm.shingles import mix, shingle_sets
from revcast.llm.storage import stored

BLOCK_SHINGLES = 1 << 18
BLOCK_ROWS = 1 << 11
LEFT, BOTH, RIGHT = 0, 1, 2  # the side of a comparison on which a text stands
MOST_MATCHES = 8
COMPARE_COST = 4
COLUMNS = 2048


def _shingled(documents: DataFrame, width: int, least: tuple[int, int]) -> DataFrame:
    """Size, signature and ordered tokens of each document's shingle set.

    Tokens below a fixed share of the hash range come first in the common order, by how many documents hold them;
    the share is half as long again as a prefix, so only these have to be counted.  The rest follow by hash and are given only
    as far as a prefix of a small set may need them.
    """
    part = min(1.0, 1.5 * (1 - least[0] / least[1]))
    bound = np.uint64(int(part * (1 << 64)) - 1) if part == 1 else np.uint64(int(part * (1 << 64)))

    @F.arrow_udf("size int, counted int, signature binary, mark bigint, tokens array<bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[], [], [], [], []]
        for tokens in shingle_sets(texts, width):
            counted = int(np.searchsorted(tokens, bound, "right"))
            longest = len(tokens) - -(-least[0] * len(tokens) // least[1]) + MOST_MATCHES
            sums = np.array([np.bitwise_xor.reduce(mix(tokens)) if len(tokens) else 0, tokens.sum() + np.uint64(len(tokens))], np.uint64)
            row = (len(tokens), counted, sums.tobytes(), int(sums.view(np.int64)[0]), tokens[:max(counted, longest)].view(np.int64))
            for column, value in zip(columns, row):
                column.append(value)
        types = (pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["size", "counted", "signature", "mark", "tokens"])

    return documents.select("id", describe("text").alias("set")).select("id", "set.*")


def choose_prefix(
    size: int, counted: int, place: np.ndarray, token: np.ndarray, holders: np.ndarray, least: tuple[int, int],
) -> tuple[int, np.ndarray]:
    """The number of matches a document asks for and its prefix tokens that other documents hold.

    The arrays have the place by hash, the token and its number of holders for each such token; tokens that only this
    document holds come before all others in the order.  A document whose prefix has fewer such tokens than matches
    are due, at any length, can't link and gets no prefix.
    """
    early = place < counted
    order = np.lexsort((token, np.where(early, holders, place), ~early))
    places = np.where(early[order], counted - early.sum() + np.arange(len(order)), place[order])
    met = np.concatenate([[0], np.cumsum(holders[order])])
    overlap = -(-least[0] * size // least[1])
    costs, lengths = [], []
    for matches in range(1, min(MOST_MATCHES, overlap) + 1):
        length = int(np.searchsorted(places, size - overlap + matches))
        if length < matches:
            return matches, token[:0]
        costs.append(met[length] * (1 + COMPARE_COST / matches))
        lengths.append(length)
    best = int(np.argmin(costs))
    return best + 1, token[order[:lengths[best]]]


def _prefixes(sets: DataFrame, least: tuple[int, int]) -> DataFrame:
    """One document for each distinct set, with its prefix: ``id, size, alone, matches, prefix``."""
    held = sets.select("id", "mark", F.posexplode("tokens").alias("place", "token"))
    holders = held.groupBy("token").agg(F.count("*").alias("holders"), F.min("mark").alias("low"), F.max("mark").alias("high"))
    shared = held.select("id", "place", "token").join(holders.where("low < high").select("token", "holders"), "token")
    lists = shared.groupBy("id").agg(F.collect_set(F.struct("place", "token", "holders")).alias("shared"))

    @F.arrow_udf("matches int, prefix array<bigint>")
    def choose(size: pa.Array, counted: pa.Array, shared: pa.Array) -> pa.Array:
        fields = [field.to_numpy() for field in shared.flatten().flatten()]
        ends = np.concatenate([[0], np.cumsum(shared.value_lengths().to_numpy())])
        rows = [choose_prefix(n, c, *(f[a:b] for f in fields), least) for n, c, a, b in zip(size.to_pylist(), counted.to_pylist(), ends, ends[1:])]
        return pa.StructArray.from_arrays([pa.array([m for m, _ in rows], pa.int32()), pa.array([p for _, p in rows], pa.list_(pa.int64()))], names=["matches", "prefix"])

    classes = sets.where("size > 0").groupBy("signature").agg(F.min(F.struct("id", "size", "counted")).alias("one")).select("one.*")
    chosen = classes.join(lists, "id").select("id", "size", (F.col("counted") - F.size("shared")).alias("alone"), choose("size", "counted", "shared").alias("own"))
    return chosen.select("id", "size", "alone", "own.*").where(F.size("prefix") > 0)


def _last_block() -> Column:
    """The number of a group's last block, so that a block has a bounded number of rows and of shingles."""
    return F.floor(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_ROWS)).alias("last")


def _members(prefixes: DataFrame) -> DataFrame:
    """The documents that meet at each hub, dealt out to its blocks: ``hub, id, size, last, part``."""
    posted = prefixes.select("id", "size", "alone", F.explode("prefix").alias("token"))
    hubs = posted.groupBy("token").agg(F.min(F.struct("alone", "id")).alias("hub"), F.count("*").alias("posted")).where("posted > 1")
    members = stored(posted.join(hubs, "token").select(F.col("hub.id").alias("hub"), "id", "size").distinct(), "hubs")
    blocks = members.groupBy("hub").agg(_last_block(), F.count("*").alias("members")).where("members > 1")
    return members.join(blocks.drop("members"), "hub").withColumn("part", F.pmod(F.xxhash64("id"), F.col("last") + 1))


def _first_places(members: DataFrame) -> DataFrame:
    """Where texts are compared first: ``hub, one, other, side, id``.

    Hubs of one block compare all with all.  At larger ones every text is compared with the hub's own document only.
    """
    each = F.explode(F.sequence(F.lit(0), F.col("last")))
    small = members.where("last = 0").select("hub", F.lit(0).alias("one"), F.lit(0).alias("other"), F.lit(BOTH).alias("side"), "id")
    large = members.where("last > 0")
    centres = large.where("id = hub").select("hub", each.alias("one"), F.lit(-1), F.lit(LEFT), "id")
    return small.union(centres).union(large.where("id <> hub").select("hub", "part", F.lit(-1), F.lit(RIGHT), "id"))


def _other_places(members: DataFrame, links: DataFrame) -> DataFrame:
    """Where texts that ``links`` don't connect with a larger hub's document are compared with the hub's other ones."""
    others = members.where("last > 0 and id <> hub")
    apart = stored(others.join(links.select(F.col("a").alias("id"), F.col("b").alias("hub")), ["hub", "id"], "left_anti"), "apart")
    sizes = apart.groupBy("hub").agg(_last_block().alias("most"))
    left, right = apart.join(sizes, "hub"), others.join(sizes, "hub")
    own = F.pmod(F.xxhash64(F.lit("apart"), "id"), F.col("most") + 1)
    left = left.select("hub", own.alias("one"), F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other"), F.lit(LEFT).alias("side"), "id")
    return left.union(right.select("hub", F.explode(F.sequence(F.lit(0), F.col("most"))), "part", F.lit(RIGHT), "id"))


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of tokens that each set on the left has in common with each on the right."""
    tokens = np.concatenate([*left, *right])
    rows = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    known, number, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    keep = counts[number] > 1
    rows, number = rows[keep], column[number[keep]]
    order = np.argsort(number, kind="stable")
    rows, number = rows[order], number[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        a, b = np.searchsorted(number, (start, start + COLUMNS))
        held = np.zeros((len(left) + len(right), min(COLUMNS, int(number[-1]) + 1 - start)), np.float32)
        held[rows[a:b], number[a:b] - start] = 1
        common += held[:len(left)] @ held[len(left):].T
    return common


def candidates(
    sizes: np.ndarray, prefixes: list[np.ndarray], matches: np.ndarray, left: np.ndarray, right: np.ndarray, least: tuple[int, int],
) -> np.ndarray:
    """Which pairs between ``left`` and ``right`` (row numbers) may link, by the sizes and prefixes of their sets."""
    asked = np.minimum(matches[left][:, None], matches[right][None])
    near = _overlaps([prefixes[i] for i in left], [prefixes[i] for i in right]) >= asked
    small, large = np.minimum(sizes[left][:, None], sizes[right][None]), np.maximum(sizes[left][:, None], sizes[right][None])
    return near & (least[1] * small >= least[0] * large) & (left[:, None] != right[None])


def linked(
    sets: list[np.ndarray], prefixes: list[np.ndarray], matches: np.ndarray, left: np.ndarray, right: np.ndarray, least: tuple[int, int],
) -> Iterator[tuple[int, int]]:
    """Links that connect what the pairs between ``left`` and ``right`` (row numbers) connect, and no other rows."""
    sizes = np.array([len(s) for s in sets])
    near = candidates(sizes, prefixes, matches, left, right, least)
    left, right, near = left[near.any(1)], right[near.any(0)], near[near.any(1)][:, near.any(0)]
    if not near.size:
        return
    common = _overlaps([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
    near &= least[1] * common >= least[0] * (sizes[left][:, None] + sizes[right][None] - common)
    group = np.arange(len(sets))
    while True:
        before = group.copy()
        lowest = np.where(near, group[right][None], len(sets)).min(1)
        group[left] = np.minimum(group[left], lowest)
        lowest = np.where(near, group[left][:, None], len(sets)).min(0)
        group[right] = np.minimum(group[right], lowest)
        if (group == before).all():
            break
    yield from ((int(i), int(group[i])) for i in np.flatnonzero(group != np.arange(len(sets))))


def near_duplicates(
    documents: DataFrame, width: int = 5, least: tuple[int, int] = (4, 5), id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Give every document the group of near duplicates it belongs to: ``doc_id, n_shingles, component_id``.

    Two documents link when the shared part of their sets of ``width``-word shingles is at least ``least``
    (numerator, denominator) of the union; ``component_id`` is the smallest id reachable by links.  Letters A to Z
    count as lower case.  A text with fewer words has all of them as its one shingle.  Texts that are null or have no
    word link with nothing, nor do rows without an id.  Repeated rows with equal text act as one and are all returned.
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sets = stored(_shingled(texts, width, least), "shingles")
    prefixes = stored(_prefixes(sets.where("id is not null"), least), "prefixes")
    members = stored(_members(prefixes), "members")

    def ends(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sides = table["side"].to_numpy()
        return np.flatnonzero(sides != RIGHT), np.flatnonzero(sides != LEFT)

    def prefix_arrays(table: pa.Table) -> list[np.ndarray]:
        return [np.array(p, np.int64) for p in table["prefix"].to_pylist()]

    def meet(table: pa.Table) -> pa.Table:
        left, right = ends(table)
        near = candidates(table["size"].to_numpy(), prefix_arrays(table), table["matches"].to_numpy(), left, right, least)
        return table.take(np.union1d(left[near.any(1)], right[near.any(0)])).drop_columns("size")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("side")  # a hub's own document comes first, so the others are linked to it
        ids = table["id"].to_numpy()
        sets = [s for chunk in table["text"].chunks for s in shingle_sets(chunk, width)]
        pairs = list(linked(sets, prefix_arrays(table), table["matches"].to_numpy(), *ends(table), least))
        return pa.table({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()), "b": pa.array([ids[j] for _, j in pairs], pa.int64())})

    def links_at(places: DataFrame) -> DataFrame:
        """Only texts with a candidate at their place are moved there; most meet none."""
        placed = places.join(prefixes.select("id", "size", "matches", "prefix"), "id").select(*places.columns, "size", "matches", "prefix")
        own = stored(placed.groupBy("hub", "one", "other").applyInArrow(meet, placed.drop("size").schema), "places")
        needed = texts.join(stored(own.select("id").distinct(), "needed"), "id", "left_semi")
        return stored(needed.join(own, "id").groupBy("hub", "one", "other").applyInArrow(compare, "a bigint, b bigint"), "links")

    links = links_at(_first_places(members))
    if not members.where("last > 0").isEmpty():
        links = links.union(links_at(_other_places(members, links)))
    groups = connected_components(links)

    named = sets.select("id", "size", "signature")
    classes = named.where("size > 0 and id is not null").groupBy("signature").agg(F.min("id").alias("first"))
    classes = classes.join(groups, F.col("first") == F.col("node"), "left").select("signature", F.coalesce("component", "first").alias("component"))
    alone = F.col("id").isNull() | (F.col("size") == 0)
    return named.join(classes, "signature", "left").select(
        F.col("id").alias("doc_id"), F.col("size").cast("bigint").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.col("component")).alias("component_id"),
    )
