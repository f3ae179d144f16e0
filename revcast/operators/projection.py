"""Field projection and processing stamps."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``source`` paths (nested fields allowed, e.g. ``metadata.location``) as ``target`` names, in order."""
    return df.select(*[F.col(source).alias(target) for target, source in mapping.items()])


def stamp(df: DataFrame, name: str, at: _dt.datetime) -> DataFrame:
    """Add a layer's processing time: one literal value for the whole run, so retries agree."""
    return df.withColumn(name, F.lit(at))
