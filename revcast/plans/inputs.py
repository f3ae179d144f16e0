"""Readers for the input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcast import schemas
from revcast.session import table_path
from revcast.sources.tables import read_table


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed forecast documents with lineage (the bronze table)."""
    return spark.read.parquet(table_path(tables_dir, "raw_forecasts"))


def hourly_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver hourly table; empty before its first refresh."""
    return read_table(spark, table_path(tables_dir, "hourly_store"), schemas.SILVER_HOURLY)


def daily_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver daily table; empty before its first refresh."""
    return read_table(spark, table_path(tables_dir, "daily_store"), schemas.SILVER_DAILY)


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry of forecast locations."""
    return spark.read.parquet(table_path(tables_dir, "sites"))


def fetch_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per HTTP fetch attempt."""
    return spark.read.parquet(table_path(tables_dir, "fetch_responses"))


def ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log lines of earlier ingest runs."""
    return spark.read.parquet(table_path(tables_dir, "ingest_log"))
