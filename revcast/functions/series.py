"""Parallel-array series blocks: zip, unnest with position, parse wall-clock times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURLY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
DAILY_TIME_FORMAT = "yyyy-MM-dd"

# The exact text shape of each supported wall-clock format.
_FORMAT_PATTERNS = {
    HOURLY_TIME_FORMAT: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$",
    DAILY_TIME_FORMAT: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def zip_series(prefix: str, fields: Sequence[str]) -> Column:
    """Align the parallel arrays ``<prefix><field>`` by position into one array of structs.

    Shorter arrays are padded with nulls up to the longest one; any null array
    gives a null result, so that document yields no rows.
    """
    return F.arrays_zip(*[F.col(f"{prefix}{name}").alias(name) for name in fields])


def unnest_series(
    df: DataFrame,
    block: str,
    fields: Sequence[str],
    keep: Sequence[Column | str],
    position: str = "position",
) -> DataFrame:
    """One row per element of the zipped block, with its 0-based ``position``.

    ``keep`` are the parent columns carried onto every element row.  The
    generator stays inside the scan's stage, and nested-field pruning means a
    Parquet scan reads only the listed arrays.
    """
    # The arrays are lifted to top-level columns in a projection first: nested-field pruning then
    # happens in that projection, and the generator sees plain columns whatever sits below it
    # (pruning through a generator above a repartition is not planned correctly by Spark 4.1).
    lifted = df.select(*keep, *[F.col(f"{block}.{name}").alias(f"_series_{name}") for name in fields])
    carried = [c for c in lifted.columns if not c.startswith("_series_")]
    zipped = lifted.select(
        *carried,
        F.posexplode(zip_series("_series_", fields)).alias(position, "_element"),
    )
    return zipped.select(
        *carried,
        F.col(position).cast("int").alias(position),
        *[F.col(f"_element.{name}").alias(name) for name in fields],
    )


def parse_wall_clock(c: Column | str, fmt: str, strict: bool = True) -> Column:
    """Parse local wall-clock text to ``timestamp_ntz``; no zone shift is applied.

    A time that a daylight-saving zone skips stays as written, whatever the
    session zone (a pattern-based parse would move 02:00 to 03:00 there).
    ``strict`` raises on text of another shape or an impossible date;
    otherwise such text gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    shaped = c.rlike(_FORMAT_PATTERNS[fmt])
    if strict:
        return F.when(shaped, c.cast("timestamp_ntz")).when(c.isNotNull(), F.raise_error(
            F.concat(F.lit(f"time text does not match {fmt}: "), c)))
    return F.when(shaped, c.try_cast("timestamp_ntz"))


def text_date(c: Column | str) -> Column:
    """The date written in the first 10 characters of ISO text (no zone)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 1, 10).try_cast("date")
