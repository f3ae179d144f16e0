"""Stored Parquet tables in numbered versions: reading, replacing and exposing them to SQL.

A table is a folder that holds one folder for each version.  A version counts from the moment at which its write is marked
complete, so readers see the former version or the new one, never a part of one, and a stop at any moment leaves the
former one current.  Nothing is moved or renamed.  A folder of plain Parquet files is a table too, of version 0; Spark's
own reader goes on to see these files after a replacement, so read tables with ``read_table``.  There is one writer at a time.

The files of former versions stay.  ``removable`` lists the folders that may go, for the storage's own retention rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PREFIX = "version"


class Version(NamedTuple):
    """One version's number and folder, and its buckets, if it has any."""

    number: int
    path: str
    complete: bool
    buckets: int
    keys: tuple[str, ...]


def _versions(spark: SparkSession, path: str) -> list[Version]:
    """The versions below a table's folder, unfinished ones included, in order."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in files.listStatus(at) if files.exists(at) else ():
        prefix, *parts = status.getPath().getName().split(".")
        if status.isDirectory() and prefix == _PREFIX:
            number, _, buckets, *keys = parts
            done = files.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append(Version(int(number), f"{path}/{status.getPath().getName()}", done, int(buckets), tuple(keys)))
    return sorted(found)


def _read_version(spark: SparkSession, version: Version, schema: StructType | None = None) -> DataFrame:
    """A version's rows; a known ``schema`` isn't looked up in the files.

    The planner learns of its buckets from a catalog entry that is dropped again at once.
    """
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(version.path)
    if not version.buckets:
        return rows
    name, location = f"revcast_{uuid.uuid4().hex}", version.path.replace("'", "\\'")
    keys = ", ".join(f"`{k}`" for k in version.keys)
    spark.sql(f"CREATE TABLE {name} ({rows._jdf.schema().toDDL()}) USING parquet "
              f"CLUSTERED BY ({keys}) INTO {version.buckets} BUCKETS LOCATION '{location}'")
    bucketed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, version: int | None = None) -> DataFrame:
    """The newest version of a stored table, or the one asked for; with ``schema`` a table that doesn't exist reads as empty."""
    known = _versions(spark, path)
    wanted = [v for v in known if v.complete and version in (None, v.number)]
    if wanted:
        return _read_version(spark, wanted[-1])
    if version:
        raise ValueError(f"{path} has no version {version}")
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        only_unfinished = known and error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if schema is None or not (only_unfinished or error.getCondition() == "PATH_NOT_FOUND"):
            raise
        return spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as the next version of the table at ``path`` and return it read back.

    With ``keys`` the rows are stored in buckets by these columns, as many as ``spark.sql.shuffle.partitions``; joins and
    windows on the keys then need no shuffle of the table.
    """
    spark = df.sparkSession
    number = max([v.number for v in _versions(spark, path) if v.complete], default=0) + 1
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) if keys else 0
    name = ".".join([_PREFIX, f"{number:06d}", uuid.uuid4().hex, str(buckets), *keys])
    version = Version(number, f"{path}/{name}", True, buckets, tuple(keys))
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if keys:
        entry = f"revcast_{uuid.uuid4().hex}"
        writer.bucketBy(buckets, *keys).option("path", version.path).saveAsTable(entry)
        spark.sql(f"DROP TABLE {entry}")
    else:
        writer.parquet(version.path)
    return _read_version(spark, version, df.schema)


def read_versions(spark: SparkSession, path: str, keep: int) -> DataFrame:
    """The rows of the ``keep`` newest versions of a table, with the number of each in ``version``."""
    newest = [v for v in _versions(spark, path) if v.complete][-keep:]
    rows = (spark.read.parquet(v.path).select(F.lit(v.number).alias("version"), "*") for v in newest)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)


def removable(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """Folders that no reader of the ``keep`` newest versions needs: older versions, and what stopped runs left behind.

    Call it while nothing is being written to the table.
    """
    known = _versions(spark, path)
    kept = [v for v in known if v.complete][-keep:]
    return [v.path for v in known if v not in kept]


def register_layers(**frames: DataFrame) -> list[str]:
    """Expose each DataFrame to SQL under its keyword name (a temporary view)."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return sorted(frames)


def query_layers(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register the frames by name and run one SQL statement over them."""
    register_layers(**frames)
    return spark.sql(sql)
