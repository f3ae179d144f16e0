"""Queries over the text tables: each applies one operator to the whole of its table.

Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``documents``, ``labels``, ``pages`` and
``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm import bpe, exact_dedup, fingerprints, language_id, mixing, ngram_join, permutation_index, personal_data, suffix_dedup, toxicity, url_filter
from revcast.session import table_path

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """A fixed fold number of each document, from its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(documents.where(_fold(5) != 0))
    found = documents.select("doc_id", (_fold(5) == 0).alias("held_out"), language_id.predicted_language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are nine tenths the same."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"), width=3, least=(9, 10))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources with weights 5, 2 and 1 takes, over at most 3 epochs."""
    return mixing.mix(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), max_epochs=3)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, learnt from the labels of two thirds of them."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(_fold(3) != 1)
    model = toxicity.fit_toxicity(documents.where(_fold(3) != 1), labels)
    scored = documents.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when strings of 50 bytes stay only in the earliest document that holds them."""
    rest = suffix_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The url verdict of each page, with decisions carried over to aliases."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and the document of it that stays."""
    return exact_dedup.copy_groups(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's token ids and of the text decoded from them."""
    vocabulary = bpe.Vocabulary.from_file()
    encoded = _table(spark, tables_dir, "documents").select("doc_id", bpe.encode_text(vocabulary).alias("tokens"))
    return encoded.select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_tokens(vocabulary), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return permutation_index.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in 4 bits at most."""
    return fingerprints.similar_fingerprints(_table(spark, tables_dir, "documents"), width=4, radius=4)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = (personal_data.span_count("entities", kind).alias(f"n_{kind}") for kind in personal_data.KINDS)
    base = F.sha2(personal_data.span_list("entities"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, personal_data.span_list(F.concat("entities", "terms")).alias("spans"))
