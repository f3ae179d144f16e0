"""Quality and business rules: range flags, thresholds, categories.

The weather preset values below are the pipeline's fixed rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Valid reading ranges, inclusive: temperature in °F, relative humidity in %.
WEATHER_RANGES: Mapping[str, tuple[str, float, float]] = {
    "is_valid_temperature": ("temperature_fahrenheit", -50, 130),
    "is_valid_humidity": ("humidity_percent", 0, 100),
}

# Daily thresholds: a hot day has a maximum of at least 95 °F, a rainy day
# more than 0.1 inch of precipitation (strictly).
HOT_DAY_MIN_MAX_TEMPERATURE = 95
RAINY_DAY_MIN_PRECIPITATION = 0.1

# Temperature categories of the daily average, first match wins, else "Cool".
TEMPERATURE_BANDS: Sequence[tuple[float, str]] = (
    (90, "Very Hot"),
    (80, "Hot"),
    (70, "Warm"),
    (60, "Mild"),
)
TEMPERATURE_DEFAULT_CATEGORY = "Cool"


def in_range(c: Column | str, lo: float, hi: float) -> Column:
    """True when ``c`` is non-null and within [lo, hi]; null gives false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.between(lo, hi), F.lit(False))


def flag_ranges(df: DataFrame, rules: Mapping[str, tuple[str, float, float]] = WEATHER_RANGES) -> DataFrame:
    """Add one boolean flag per rule ``flag -> (column, lo, hi)``; rows are kept."""
    return df.withColumns({flag: in_range(column, lo, hi) for flag, (column, lo, hi) in rules.items()})


def keep_valid(df: DataFrame, flags: Sequence[str] = ("is_valid_temperature",)) -> DataFrame:
    """Keep rows on which every listed flag is true (gold ignores humidity).

    ``flag = true`` drops null flags too and is pushed down to the Parquet scan.
    """
    cond = F.lit(True)
    for flag in flags:
        cond = cond & (F.col(flag) == F.lit(True))
    return df.where(cond)


def flag_thresholds(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add one boolean flag per ``flag -> predicate``; a null predicate gives false."""
    return df.withColumns({flag: F.coalesce(pred, F.lit(False)) for flag, pred in rules.items()})


def categorize(
    c: Column | str,
    bands: Sequence[tuple[float, str]] = TEMPERATURE_BANDS,
    default: str = TEMPERATURE_DEFAULT_CATEGORY,
) -> Column:
    """First band whose lower bound ``c`` reaches; a null value falls to ``default``."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, label in bands:
        expr = F.when(c >= lo, label) if expr is None else expr.when(c >= lo, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
