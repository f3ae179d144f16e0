"""Turn raw documents into a tokenised training mix, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before kept.  All but the last return
the columns of ``documents``; ``run`` stores every stage's result and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm import bpe, exact_dedup, mixing, ngram_join, toxicity
from revcast.llm.storage import stored
from revcast.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that score 0.7 or more for toxicity."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = toxicity.fit_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(model) < 0.7)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: the newest document's, and of its repeated rows the first in order."""
    groups = stored(exact_dedup.copy_groups(docs), "copies")
    dropped = groups.where("not kept").select(F.col("doc_id").alias("of"), F.col("text_sha256").alias("copy")).distinct()
    marked = docs.select(_row(), "doc_id", F.lower(F.hex(exact_dedup.text_digest("text"))).alias("text_sha256"))
    rest = marked.join(dropped, (F.col("text_sha256") == F.col("copy")) & F.col("doc_id").eqNullSafe(F.col("of")), "left_anti")
    repeated = groups.where("kept and group_size > 1").groupBy("text_sha256").count().where("count > 1")
    repeated = stored(repeated.select("text_sha256"), "repeated-rows")
    if repeated.isEmpty():
        return rest.select("row.*")
    single = rest.join(repeated, "text_sha256", "left_anti").select("row.*")
    first = rest.join(repeated, "text_sha256", "left_semi").groupBy("text_sha256").agg(F.min("row").alias("row"))
    return single.unionByName(first.select("row.*"))


def _row() -> Column:
    """A whole document in one column, so that its own columns can't clash with those that a stage adds."""
    return F.struct("*").alias("row")


def _with_key(docs: DataFrame) -> DataFrame:
    """``row, text, key``; the key tells texts apart: the row's id, or a hash of the text where the id is null or shared."""
    shared = docs.groupBy(F.col("doc_id").alias("of")).count().where("of is null or count > 1")
    shared = stored(shared.select("of", F.lit(True).alias("shared")), "shared-ids")
    if shared.isEmpty():
        return docs.select(_row(), "text", F.col("doc_id").alias("key"))
    key = F.when(F.col("shared"), F.shiftrightunsigned(F.xxhash64("text"), 1)).otherwise(F.col("doc_id"))
    rows = docs.select(_row(), "doc_id", "text")
    return rows.join(shared, F.col("doc_id").eqNullSafe(F.col("of")), "left").select("row", "text", key.alias("key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    keyed = _with_key(docs)
    groups = ngram_join.near_duplicates(keyed, width=5, least=(4, 5), id_col="key")
    dropped = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(dropped, "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents until the sources have their target weights.

    The one document that a source's target takes in part is rounded to whole copies; texts without words stay once.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    plan = mixing.mix(docs).groupBy(F.col("doc_id").alias("of")).agg(F.max(copies).alias("copies")).where("copies > 0")
    mixed = docs.select(_row(), "doc_id").join(plan, F.col("doc_id").eqNullSafe(F.col("of")))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, ready for training."""
    encoded = docs.select("doc_id", "source", bpe.encode_text(bpe.Vocabulary.from_file()).alias("tokens"))
    return encoded.withColumn("n_tokens", F.size("tokens").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents of ``tables_dir`` and return the tokenised mix."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
