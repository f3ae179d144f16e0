"""Personal data in texts: patterns for protected entities, and terms that reveal them.

Removing an address doesn't hide its owner when other words of the text name them just as well.  Following
information-theoretic sanitisation, the corpus tells how much of an entity's information a term of the same text
discloses: all of it when the term occurs only with that entity, little when it occurs everywhere.  Terms above a
threshold are generalised with the entity, wherever they stand in its texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from revcast.llm.shingles import LETTERS, slices, word_hashes
from revcast.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
TERM = re.compile("[A-Za-z\u0080-\U0010FFFF]{3,}")  # what LETTERS takes for a word
COMMON = 1000
BITS = 22
MOST_PAIRS = 1 << 20

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``, found from it so that long runs of letters cost one pass."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def entity_spans(text: str) -> list[Span]:
    """The protected entities of a text as (kind, start, end), by kind and then start.

    Matches of one kind are the leftmost ones and don't overlap; one that fails its check is dropped whole.
    """
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def term_hashes(terms: list[str]) -> np.ndarray:
    """The hash of each term, the same for both cases of A to Z."""
    parts = [word_hashes(offsets, data, LETTERS)[0] for _, offsets, data in slices(pa.array(terms, pa.string()))]
    return np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)


SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
SCANNED = [("spans", ArrayType(SPAN)), ("entities", ArrayType(LongType())), ("whole", LongType()), ("text", StringType())]


@F.arrow_udf(StructType([StructField(*field) for field in SCANNED]))
def _scan(texts: pa.Array) -> pa.Array:
    """Each text's entities; a text that has any comes with their digests, its own digest and itself."""
    spans: list[Span] = []
    ends, entities, wholes, held = [0], [], [], []
    for value in texts:
        text = value.as_py() or ""
        own = entity_spans(text)
        spans += own
        ends.append(len(spans))
        entities.append(sorted({_digest(text[start:end]) for _, start, end in own}))
        wholes.append(_digest(text) if own else None)
        held.append(text if own else None)
    span_rows = pa.StructArray.from_arrays([pa.array([x[i] for x in spans], t) for i, t in enumerate((pa.string(), pa.int32(), pa.int32()))], names=["kind", "start", "end"])
    columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), span_rows), pa.array(entities, pa.list_(pa.int64())), pa.array(wholes, pa.int64()), pa.array(held, pa.string())]
    return pa.StructArray.from_arrays(columns, names=[name for name, _ in SCANNED])


def _document_counts(documents: DataFrame, text_col: str) -> DataFrame:
    """In how many documents each term occurs: ``term, documents``.  Every text is read."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for _, offsets, data in slices(batch.column(0)):
                words, _, bounds = word_hashes(offsets, data, LETTERS)
                found += [np.unique(words[a:b]) for a, b in zip(bounds, bounds[1:])]
            terms, holding = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(holding, pa.int64())], names=["term", "holding"])

    counts = documents.select(text_col).mapInArrow(count, "term bigint, holding bigint")
    return counts.groupBy("term").agg(F.sum("holding").alias("documents"))


def _entity_texts(found: DataFrame) -> DataFrame:
    """Each different text with entities once: ``whole, text, spans, copies, groups``.

    Entities that occur in the same texts form one group, a struct of ``group`` and the number of documents
    ``holding`` it, so a list of a thousand addresses is compared with its words once.
    """
    copies = found.where("whole is not null").groupBy("whole").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    texts = found.join(copies.select("row", "copies"), "row")
    held = stored(texts.select("whole", "copies", F.explode("entities").alias("entity")), "held-entities")
    groups = held.groupBy("entity").agg(F.bit_xor(F.xxhash64("whole")).alias("group"), F.sum("copies").alias("holding"))
    groups = held.join(groups, "entity").groupBy("whole").agg(F.collect_set(F.struct("group", "holding")).alias("groups"))
    return stored(texts.join(groups, "whole").select("whole", "text", "spans", "copies", "groups"), "entity-texts")


def _together(texts: DataFrame, counts: DataFrame, total: int, threshold: float) -> DataFrame:
    """In how many texts and documents a group meets a term: ``group, term, holding, texts, together``.

    Terms in more documents than a group's telling terms can be are left out early where they are common; the table
    of common terms has a bounded size, as a document has only so many terms.
    """
    common = counts.where(F.col("documents") * COMMON > total).toArrow()
    order = np.argsort(common["term"].to_numpy())
    known, spread = np.append(common["term"].to_numpy()[order], 0), np.append(common["documents"].to_numpy()[order], 0)
    keys, sums = ["group", "term", "holding"], ["texts", "together"]

    def summed(parts: list[tuple[np.ndarray, int, int, int]]) -> Iterator[pa.RecordBatch]:
        sizes = [len(p[0]) for p in parts]
        terms = np.concatenate([np.empty(0, np.int64), *(p[0] for p in parts)])
        group, holding, copies = (np.repeat(np.array([p[i] for p in parts], np.int64), sizes) for i in (1, 2, 3))
        table = pa.table([group, terms, holding, np.ones(len(terms), np.int64), copies], names=keys + sums)
        yield from table.group_by(keys, use_threads=False).aggregate([(n, "sum") for n in sums]).select(keys + [f"{n}_sum" for n in sums]).rename_columns(keys + sums).to_batches()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, groups, parts, size = batch.column(1).to_pylist(), batch.column(2), [], 0
            for first, offsets, data in slices(batch.column(0)):
                words, _, bounds = word_hashes(offsets, data, LETTERS)
                for i, (a, b) in enumerate(zip(bounds, bounds[1:]), first):
                    terms = np.unique(words[a:b]).view(np.int64)
                    at = np.searchsorted(known[:-1], terms)
                    documents = np.where(known[at] == terms, spread[at], 0)
                    for own in groups[i].as_py():
                        most = own["holding"] * (total / own["holding"]) ** (1 - threshold) + 1
                        parts.append((terms[documents <= most], own["group"], own["holding"], copies[i]))
                        size += len(parts[-1][0])
                        if size > MOST_PAIRS:
                            yield from summed(parts)
                            parts, size = [], 0
            yield from summed(parts)

    met = texts.select("text", "copies", "groups").mapInArrow(meet, ", ".join(f"{n} bigint" for n in keys + sums))
    return met.groupBy("group", "term").agg(F.max("holding").alias("holding"), *(F.sum(n).alias(n) for n in sums))


def _occurrences(texts: DataFrame, telling: DataFrame) -> DataFrame:
    """Where the telling terms of each text's groups stand, outside its entities: ``whole, start, end``.

    A table of 2**22 bits, whatever the number of telling pairs, keeps most other words out of the join.
    """
    bit = F.shiftrightunsigned(F.col("group").bitwiseXOR(F.col("term")), 64 - BITS).cast("int")
    wanted = np.zeros(1 << BITS, bool)
    wanted[telling.select(bit.alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    packed = np.packbits(wanted).tobytes()
    names = ["whole", "group", "term", "start", "end"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        for batch in batches:
            rows = [np.empty((0, 5), np.int64)]
            for whole, text, spans, groups in zip(*(column.to_pylist() for column in batch.columns)):
                places = np.array([m.span() for m in TERM.finditer(text)], np.int64).reshape(-1, 2)
                inside = np.zeros(len(text) + 1, np.int64)
                for span in spans:
                    inside[span["start"] + 1:span["end"] + 1] = 1
                inside = np.cumsum(inside)
                free = inside[places[:, 0]] == inside[places[:, 1]]
                terms, places = term_hashes(TERM.findall(text))[free], places[free]
                for own in groups:
                    hit = table[(terms ^ np.int64(own["group"])).view(np.uint64) >> np.uint64(64 - BITS)]
                    if hit.any():
                        same = np.ones(int(hit.sum()), np.int64)
                        rows.append(np.column_stack([same * whole, same * own["group"], terms[hit], places[hit]]))
            table_rows = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in table_rows.T], names=names)

    found = texts.select("whole", "text", "spans", "groups").mapInArrow(mark, ", ".join(f"{n} bigint" for n in names))
    return found.join(telling, ["group", "term"], "left_semi").select("whole", F.col("start").cast("int"), F.col("end").cast("int"))


def chance_of(texts: Column, others: Column, share: Column) -> Column:
    """The logarithm of a bound on how likely it is that ``texts`` of ``texts + others`` hold by chance what a ``share`` of all do."""
    size = texts + others
    rest = F.when(others > 0, others * F.log((1 - share) * size / others)).otherwise(0.0)
    return F.when(texts > share * size, texts * F.log(share * size / texts) + rest).otherwise(0.0)


def disclosing_terms(texts: DataFrame, counts: DataFrame, total: int, chance: float, threshold: float) -> DataFrame:
    """Pairs ``group, term`` in which the term discloses at least ``threshold`` of the information of the group's entities.

    The information of an entity is -log p(entity) over documents; a term discloses its pointwise mutual information
    with it.  A pair counts when two texts at least hold both, and when the probability that any of the corpus's terms
    would meet the entity in so many texts by chance is ``chance`` at most.  Copies of one text are one text there, so
    they prove nothing, and a rare term needs few texts to show a rare entity.
    """
    permitted = math.log(chance / max(1, counts.count()))
    pairs = _together(texts, counts, total, threshold).join(counts, "term")
    information = F.greatest(F.lit(math.log(total)) - F.log("holding"), F.lit(1e-9))
    disclosed = 1 + F.log(F.col("together") / F.col("documents")) / information
    certain = chance_of(F.col("texts"), F.col("documents") - F.col("together"), F.col("holding") / total) <= permitted
    return pairs.where((F.col("texts") > 1) & (disclosed >= threshold) & certain).select("group", "term")


def find_personal_data(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", chance: float = 0.01, threshold: float = 0.9,
) -> DataFrame:
    """Find what to take out of each document: ``doc_id, entities, terms``, arrays of ``kind, start, end``.

    ``entities`` are e-mail and IP addresses, card and phone numbers; ``terms`` are the words anywhere in the text that
    disclose them by what the whole corpus shows.  Offsets count code points, ends are exclusive, and both arrays are
    in order of kind and start.  A null text is an empty one and has neither.
    """
    scanned = documents.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), _scan(text_col).alias("found"))
    found = stored(scanned.select("id", "row", "found.*"), "entities")
    texts, counts = _entity_texts(found), stored(_document_counts(documents, text_col), "term-counts")
    telling = stored(disclosing_terms(texts, counts, max(2, found.count()), chance, threshold), "telling-terms")
    term = F.struct(F.lit("term").alias("kind"), "start", "end")
    terms = _occurrences(texts, telling).groupBy(F.col("whole").alias("of")).agg(F.array_sort(F.collect_set(term)).alias("terms"))
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    # Texts without entities have no digest; their row numbers spread them over the join's tasks.
    return found.join(terms, F.coalesce("whole", "row") == F.col("of"), "left").select(
        F.col("id").alias("doc_id"), F.col("spans").alias("entities"), F.coalesce("terms", none).alias("terms"),
    )


def span_count(spans: str | Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def span_list(spans: str | Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


@F.arrow_udf(StringType())
def generalised(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The text with each span replaced by its kind, like ``<email>``; spans that touch one replaced before are part of it."""
    results = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        parts, at = [], 0
        for span in sorted(own or (), key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= at:
                parts += [text[at:span["start"]], f"<{span['kind']}>"]
            at = max(at, span["end"])
        results.append(None if text is None else "".join(parts) + text[at:])
    return pa.array(results, pa.string())
