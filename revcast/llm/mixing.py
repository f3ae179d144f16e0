"""Mixing sources to target weights by capped water-filling, with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 4_000


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3) -> DataFrame:
    """Share the total size out to the sources: adds ``target`` to ``source, source_size``.

    Sources take the weights in turn, by code point order with null last.  A source stops at ``max_epochs`` times
    its size, and what it would exceed that by goes to the others in proportion to their weights.  Filling in order
    of size per weight finds the common level at which all of them are full or share alike.  ``sources`` has one
    row per source, so its ordered windows stay small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    filled = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(everything) - below
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    filled = filled.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    level = F.first("level", ignorenulls=True).over(everything)
    share = F.coalesce(level * F.col("weight"), F.col("cap"))
    return filled.select("source", "source_size", F.least("cap", share).alias("target"))


def mix(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 0,
    id_col: str = "doc_id", source_col: str = "source", text: str | Column = "text",
) -> DataFrame:
    """Say how many words of each document the mix takes: ``doc_id, size, source_size, target, taken``.

    Every document is taken as many whole times as its source's target holds its size.  The rest of the target goes
    to further documents of the source in a seeded random order, each once more, the last of them in part, so the
    words taken meet the target to the word.  Reruns agree.  The running total in that order is summed per bucket
    of the order first, so one large source is spread over many tasks.  Null texts have size 0, a null source is a
    source of its own, null ids come first in hash order, and an empty table gives an empty result.
    """
    order = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    sized = stored(
        documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text).alias("size"), order.alias("order")),
        "sizes",
    )
    buckets = sized.count() // BUCKET_ROWS + 1
    sized = sized.withColumn("bucket", F.floor(F.col("order") * buckets))
    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, max_epochs)
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    parts = parts.withColumn("before", before).alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select(
        F.col("p.source").alias("part_source"), F.col("bucket").alias("part_bucket"), "before", "source_size", "target",
    )
    running = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    rows = sized.withColumn("running", running - F.col("size")).join(parts, F.expr("source <=> part_source and bucket = part_bucket"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rest = F.round((rate - F.floor(rate)) * F.col("source_size")) - F.col("before") - F.col("running")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), rest.cast("bigint")))
    return rows.select("doc_id", "size", "source_size", "target", (F.floor(rate) * F.col("size") + extra).cast("bigint").alias("taken"))
