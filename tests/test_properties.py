"""Order independence, idempotent loads and the shape of the physical plans."""

from __future__ import annotations

import json
import os

import pytest
from revcast import schemas


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_schema_of_bronze_rows_is_declared(spark):
    assert [f.name for f in schemas.BRONZE.fields] == ["source_file", "load_timestamp", "bronze_version", "metadata",
                                                       "raw_data"]
