"""Intermediate tables in the shared folder, which cut lineage and survive the loss of any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revcast.session import run_dir


#: Has Spark delete a query's shuffle files when it ends instead of whenever memory is next tidied up.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and return the table read back; what was shuffled for it is deleted."""
    spark = df.sparkSession
    path, before = run_dir(spark, f"llm-{name}"), spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
