"""Refreshing stored tables in place, and the cases in which rows used to get lost."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from revcast import schemas
from revcast.plans import operations
from revcast.sources.tables import read_table, read_versions, removable, write_table

AT = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
CLOCK = ("silver_processing_timestamp",)


def test_failed_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="broken"):
        write_table(read_table(spark, path).withColumn("id", F.raise_error(F.lit("broken"))), path)
    assert read_table(spark, path).count() == 3


def test_only_a_missing_path_reads_as_empty(spark, scratch):
    schema = schemas.SILVER_DAILY
    assert read_table(spark, f"{scratch}/none", schema).count() == 0
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(AnalysisException):
        read_table(spark, f"{scratch}/empty", schema)


def test_short_zone_names_are_known(spark):
    zones = {r[0] for r in operations.known_zones(spark).collect()}
    assert {"GMT", "EST", "Japan", "UTC", "Europe/Berlin"} <= zones and "Mars/Olympus" not in zones


def _unfinish(path: str, number: int) -> None:
    """Turn a version that the test wrote into one whose write was stopped before its end."""
    folder = next(n for n in os.listdir(path) if n.startswith(f"version.{number:06d}"))
    os.remove(f"{path}/{folder}/_SUCCESS")


@pytest.mark.parametrize("keys", [(), ("id",)])
def test_a_stop_at_any_moment_leaves_a_whole_table(spark, scratch, keys):
    path, schema = f"{scratch}/table", spark.range(1).schema
    assert read_table(spark, path, schema).count() == 0
    write_table(spark.range(3), path, keys)
    _unfinish(path, 1)  # stopped during the first write
    assert read_table(spark, path, schema).count() == 0
    write_table(spark.range(4), path, keys)
    write_table(read_table(spark, path).union(spark.range(10, 12)), path, keys)
    assert read_table(spark, path).count() == 6
    _unfinish(path, 2)  # stopped while the second version was written from the first
    assert read_table(spark, path, schema).count() == 4
    with pytest.raises(ValueError, match="no version 2"):
        read_table(spark, path, version=2)
    write_table(read_table(spark, path).union(spark.range(10, 12)), path, keys)
    assert read_table(spark, path).count() == 6 and read_table(spark, path, version=1).count() == 4
    assert read_versions(spark, path, 2).groupBy("version").count().orderBy("version").collect() == [(1, 4), (2, 6)]
    assert len(removable(spark, path, keep=2)) == 2 and len(removable(spark, path, keep=1)) == 3


def test_plain_files_are_a_table(spark, scratch):
    path = f"{scratch}/plain"
    spark.range(3).write.parquet(path)
    assert read_table(spark, path).count() == 3
    assert write_table(read_table(spark, path).limit(1), path).count() == read_table(spark, path).count() == 1
