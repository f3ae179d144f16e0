"""Session helpers: run folders, the run clock and table locations."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs, staging tables and stream progress live below it, so they
    survive the loss of any executor.  Only a local-mode session without the
    setting gets a fresh folder of its own (as in tests).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running revcast jobs")
    folder = tempfile.mkdtemp(prefix="revcast-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/revcast/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def run_clock(at: _dt.datetime | None = None) -> _dt.datetime:
    """The single clock value of a run, as an aware UTC datetime.

    Capturing it once on the driver and passing it as a literal keeps every
    task, retry and action of the run on the same value.
    """
    if at is None:
        at = _dt.datetime.now(_dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return at.astimezone(_dt.timezone.utc)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table named ``name`` inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else f"{tables_dir.rstrip('/')}/{name}.parquet"
