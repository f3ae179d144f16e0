"""Keep-newest, insert-only and upsert merges expressed as window and join plans.

Parquet tables have no MERGE command, so a merge is a plan that computes the
table after the merge: the insert-only merge anti-joins the source against
the target's keys; the upsert anti-joins the target against the source's
keys and adds the source rows.  Sinks in ``revcast.sources.tables``
then write that plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` (give descending columns for newest).

    Null key values form their own group.  The ``row_number() = 1`` shape is
    planned as a partial group limit before the shuffle and a final one
    after it, so each key ships at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not yet in ``target`` (insert-only merge).

    Every source row of an unseen key is returned, so repeated rows of a new
    path are all inserted; existing target rows never change.  Only the key
    columns of the target are read.
    """
    return source.join(target.select(*keys).distinct(), on=list(keys), how="left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """The table after an upsert of ``source`` into ``target`` on ``keys``.

    A matched target row is replaced by the source row entirely, nulls
    included; unmatched target rows stay (repeats stay repeated); unmatched
    source rows are added.  With plain equality a null key never matches, so
    null-key target rows stay and null-key source rows are added.  Source
    keys must already be unique (see ``latest_per_key``).

    The target is anti-joined with the source's key column only, a join that
    adaptive execution can split when one key holds a large share of the
    target.  ``source`` is read twice (keys and rows), so give a stored
    table rather than an expensive plan.
    """
    src_keys = source.select(*[F.col(k).alias(f"_src_{k}") for k in keys])
    parts = [
        (target[k].eqNullSafe(src_keys[f"_src_{k}"]) if null_safe else target[k] == src_keys[f"_src_{k}"])
        for k in keys
    ]
    kept = target.join(src_keys, on=reduce(lambda a, b: a & b, parts), how="left_anti")
    return kept.unionByName(source.select(*target.columns))
