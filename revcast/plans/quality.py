"""Data-quality jobs over bronze documents and the stored silver hourly table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast import schemas
from revcast.functions.rules import WEATHER_RANGES, in_range
from revcast.functions.series import DAILY_TIME_FORMAT, parse_wall_clock
from revcast.operators.merge import latest_per_key
from revcast.plans import inputs
from revcast.plans.silver import FLATTEN_DAILY_SQL, FLATTEN_HOURLY_SQL
from revcast.session import run_clock, run_dir
from revcast.sources.tables import read_table, write_table


def _block_problem(block: str, fields: list[str]) -> Column:
    lengths = [F.size(F.col(f"{block}.{f}")) for f in fields]
    arrays_null = [F.col(f"{block}.{f}").isNull() for f in fields]
    sizes = [F.when(~n, s) for n, s in zip(arrays_null, lengths)]
    lo, hi = F.least(*sizes), F.greatest(*sizes)
    any_null = arrays_null[0]
    for n in arrays_null[1:]:
        any_null = any_null | n
    problem = (
        F.when(F.col(block).isNull(), "block_null")
        .when(any_null, "array_null")
        .when(lo != hi, "length_mismatch")
    )
    return F.struct(
        F.lit(block.rsplit(".", 1)[-1]).alias("block"),
        problem.alias("problem"),
        F.when(F.col(block).isNotNull(), lo).cast("int").alias("min_length"),
        F.when(F.col(block).isNotNull(), hi).cast("int").alias("max_length"),
    )


def find_misaligned_series(bronze: DataFrame) -> DataFrame:
    """Documents whose hourly or daily block is null, has a null array, or arrays of unequal length.

    Each row is checked where it is read; only problem rows reach the
    de-duplicating shuffle (copies of one file give one row).
    """
    checks = bronze.select(
        "source_file",
        F.col("metadata.location").alias("location"),
        F.inline(F.array(
            _block_problem("raw_data.hourly", schemas.HOURLY_FIELDS),
            _block_problem("raw_data.daily", schemas.DAILY_FIELDS),
        )),
    )
    return checks.where(F.col("problem").isNotNull()).dropDuplicates(["source_file", "block"])


def count_quality_flags(hourly: DataFrame) -> DataFrame:
    """Per location and day: rows, invalid-value and null-value tallies."""
    return hourly.groupBy("location", F.to_date("observation_timestamp").alias("observation_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("is_valid_temperature")).alias("invalid_temperature"),
        F.count_if(~F.col("is_valid_humidity")).alias("invalid_humidity"),
        F.count_if(F.col("temperature_fahrenheit").isNull()).alias("null_temperature"),
        F.count_if(F.col("humidity_percent").isNull()).alias("null_humidity"),
        F.count_if(F.col("precipitation_inches").isNull()).alias("null_precipitation"),
    )


def set_aside_invalid(hourly: DataFrame) -> DataFrame:
    """Rows failing a range check, with the reason ('temperature', 'humidity' or 'both')."""
    bad_t, bad_h = ~F.col("is_valid_temperature"), ~F.col("is_valid_humidity")
    return hourly.where(bad_t | bad_h).select(
        "location",
        "observation_timestamp",
        "temperature_fahrenheit",
        "humidity_percent",
        F.when(bad_t & bad_h, "both").when(bad_t, "temperature").otherwise("humidity").alias("reason"),
        "ingestion_timestamp",
    )


def find_duplicate_documents(bronze: DataFrame) -> DataFrame:
    """Documents (location, fetch time) stored more than once, as repeated rows or copies under other paths."""
    return (
        bronze.groupBy(
            F.col("metadata.location").alias("location"),
            F.col("metadata.ingestion_timestamp").alias("ingestion_timestamp"),
        )
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("distinct_files"),
            F.min("load_timestamp").alias("first_load"),
            F.max("load_timestamp").alias("last_load"),
        )
        .where(F.col("copies") > 1)
    )


def check_daily_against_hourly(bronze: DataFrame) -> DataFrame:
    """Daily extremes that disagree with the extremes of the same document's hourly values.

    Both series sit in the same row, so the comparison is made inside each
    document with array functions: no shuffle of the 168 hourly rows per
    document is needed.  Only disagreeing rows are de-duplicated.
    """
    hourly_ok = F.col("raw_data.hourly").isNotNull()
    for f in schemas.HOURLY_FIELDS:
        hourly_ok = hourly_ok & F.col(f"raw_data.hourly.{f}").isNotNull()
    # Each hour as (date text, temperature), computed once per document; a well-formed
    # yyyy-MM-ddTHH:mm text falls on the date written in its first 10 characters.
    hours = F.when(hourly_ok, F.transform(
        F.arrays_zip(*[F.col(f"raw_data.hourly.{f}").alias(f) for f in ("time", "temperature_2m")]),
        lambda h: F.named_struct(F.lit("day"), F.substring(h["time"], 1, 10), F.lit("t"), h["temperature_2m"]),
    ))
    days = F.arrays_zip(*[F.col(f"raw_data.daily.{f}").alias(f) for f in schemas.DAILY_FIELDS])
    per_day = bronze.select(
        "source_file",
        F.col("metadata.location").alias("location"),
        hours.alias("_hours"),
        F.explode(days).alias("_day"),
    ).withColumn("forecast_date", parse_wall_clock("_day.time", DAILY_TIME_FORMAT))
    temps = F.transform(
        F.filter("_hours", lambda h: (h["day"] == F.col("_day.time")) & h["t"].isNotNull()), lambda h: h["t"]
    )
    out = per_day.select(
        "source_file",
        "location",
        "forecast_date",
        F.col("_day.temperature_2m_max").alias("daily_max"),
        F.array_max(temps).alias("hourly_max"),
        F.col("_day.temperature_2m_min").alias("daily_min"),
        F.array_min(temps).alias("hourly_min"),
    )
    disagree = ~F.col("hourly_max").eqNullSafe(F.col("daily_max")) | ~F.col("hourly_min").eqNullSafe(F.col("daily_min"))
    return out.where(disagree).dropDuplicates()


def count_hourly_coverage(hourly: DataFrame) -> DataFrame:
    """Per named location and day: distinct hours present and hours missing from 24."""
    return (
        hourly.where(F.col("location").isNotNull())
        .groupBy("location", F.to_date("observation_timestamp").alias("observation_date"))
        .agg(F.count_distinct("observation_timestamp").alias("hours"))
        .withColumn("missing_hours", F.lit(24) - F.col("hours"))
    )


def repair_hourly(hourly: DataFrame) -> DataFrame:
    """Exactly one row per location and hour (null location one value): the newest stored one."""
    order = [F.col(c).desc() for c in ("ingestion_timestamp", "load_timestamp", "silver_processing_timestamp")]
    # The remaining columns only make the choice among equally new rows deterministic.
    order += [F.col(c).desc() for c in schemas.SILVER_HOURLY_COLUMNS[2:9]]
    return latest_per_key(hourly, ("location", "observation_timestamp"), order).select(*schemas.SILVER_HOURLY_COLUMNS)


def check_expectations(table: DataFrame, name: str, key: tuple[str, ...], rules: dict[str, Column]) -> DataFrame:
    """One row per expectation on ``table``: a unique ``key``, and each rule that every row has to meet.

    Rows are counted per key first, so a repeated key costs one row per task; null is a key value like any other.
    """
    per_key = table.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(r) for r, rule in rules.items()])
    repeated = F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(0)
    totals = per_key.agg(F.sum("_rows").alias("_rows"), F.sum(repeated).alias("unique_key"), *[F.sum(r).alias(r) for r in rules])
    checks = [F.struct(F.lit(c).alias("expectation"), F.coalesce(c, F.lit(0)).alias("failing_rows")) for c in ("unique_key", *rules)]
    return totals.select(F.lit(name).alias("table_name"), F.coalesce("_rows", F.lit(0)).alias("rows_checked"),
                         F.inline(F.array(*checks))).select(
        "table_name", "expectation", "rows_checked", "failing_rows", (F.col("failing_rows") == 0).alias("passed"))


def check_stored_tables(bronze: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """The expectations on the stored bronze and silver tables: unique keys, named locations, sound readings and flags."""
    named = {"location_present": F.col("location").isNotNull()}
    sound = {flag: in_range(*bounds) for flag, bounds in WEATHER_RANGES.items()}
    readings = {
        "temperature_in_range": sound["is_valid_temperature"],
        "humidity_in_range": sound["is_valid_humidity"],
        "flags_agree": reduce(and_, (F.col(flag) == rule for flag, rule in sound.items())),
    }
    return (
        check_expectations(bronze, "raw_forecasts", ("source_file",), {})
        .unionByName(check_expectations(hourly, "hourly_store", ("location", "observation_timestamp"), named | readings))
        .unionByName(check_expectations(daily, "daily_store", ("location", "forecast_date"), named))
    )


# Jobs over a tables folder -------------------------------------------------


def misaligned_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze documents with missing or misaligned series."""
    return find_misaligned_series(inputs.bronze(spark, tables_dir))


def quality_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality tallies of the stored hourly table per location and day."""
    return count_quality_flags(inputs.hourly_store(spark, tables_dir))


def invalid_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows failing a range check to a quarantine table and return it."""
    out_dir = out_dir or run_dir(spark, "invalid_readings")
    return write_table(set_aside_invalid(inputs.hourly_store(spark, tables_dir)), f"{out_dir}/quarantine_hourly")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents stored more than once in bronze."""
    return find_duplicate_documents(inputs.bronze(spark, tables_dir))


def daily_hourly_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose daily extremes disagree with their hourly values."""
    return check_daily_against_hourly(inputs.bronze(spark, tables_dir))


def hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours present and missing per location and day of the stored hourly table."""
    return count_hourly_coverage(inputs.hourly_store(spark, tables_dir))


def repair_table_in_place(spark: SparkSession, table: str) -> DataFrame:
    """Repair a stored silver hourly table at ``table`` and overwrite it with the repaired rows."""
    return write_table(repair_hourly(read_table(spark, table)), table)


def repair_hourly_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite the silver hourly table with one row per location and hour and return it."""
    out_dir = out_dir or run_dir(spark, "repair_hourly_store")
    return write_table(repair_hourly(inputs.hourly_store(spark, tables_dir)), f"{out_dir}/silver_hourly")


def table_expectations(spark: SparkSession, tables_dir: str, monitoring_table: str | None = None) -> DataFrame:
    """Check the stored tables, append the outcome to ``monitoring_table`` with the time of the check, and return it."""
    monitoring_table = monitoring_table or f"{run_dir(spark, 'table_expectations')}/expectations"
    at = F.lit(run_clock())
    checks = check_stored_tables(inputs.bronze(spark, tables_dir), inputs.hourly_store(spark, tables_dir),
                                 inputs.daily_store(spark, tables_dir))
    checks.withColumn("checked_at", at).coalesce(1).write.mode("append").parquet(monitoring_table)
    return spark.read.parquet(monitoring_table).where(F.col("checked_at") == at).drop("checked_at")


# Reference SQL (DuckDB) for the jobs above.
QUALITY_FLAG_COUNTS_SQL = """
SELECT location, CAST(observation_timestamp AS DATE) AS observation_date, count(*) AS rows,
       count(*) FILTER (WHERE NOT is_valid_temperature) AS invalid_temperature,
       count(*) FILTER (WHERE NOT is_valid_humidity) AS invalid_humidity,
       count(*) FILTER (WHERE temperature_fahrenheit IS NULL) AS null_temperature,
       count(*) FILTER (WHERE humidity_percent IS NULL) AS null_humidity,
       count(*) FILTER (WHERE precipitation_inches IS NULL) AS null_precipitation
FROM hourly_store GROUP BY ALL
"""

INVALID_READINGS_SQL = """
SELECT location, observation_timestamp, temperature_fahrenheit, humidity_percent,
       CASE WHEN NOT is_valid_temperature AND NOT is_valid_humidity THEN 'both'
            WHEN NOT is_valid_temperature THEN 'temperature' ELSE 'humidity' END AS reason,
       ingestion_timestamp
FROM hourly_store WHERE NOT is_valid_temperature OR NOT is_valid_humidity
"""

DUPLICATE_DOCUMENTS_SQL = """
SELECT metadata.location AS location, metadata.ingestion_timestamp AS ingestion_timestamp, count(*) AS copies,
       count(DISTINCT source_file) AS distinct_files, min(load_timestamp) AS first_load, max(load_timestamp) AS last_load
FROM raw_forecasts GROUP BY ALL HAVING count(*) > 1
"""

HOURLY_COVERAGE_SQL = """
SELECT location, CAST(observation_timestamp AS DATE) AS observation_date,
       count(DISTINCT observation_timestamp) AS hours, 24 - count(DISTINCT observation_timestamp) AS missing_hours
FROM hourly_store WHERE location IS NOT NULL GROUP BY ALL
"""

MISALIGNED_SERIES_SQL = """
WITH b AS (SELECT DISTINCT ON (source_file) * FROM raw_forecasts), c AS (
  SELECT source_file, metadata.location AS location, 'hourly' AS block, raw_data.hourly IS NULL AS block_null,
         [len(raw_data.hourly.time), len(raw_data.hourly.temperature_2m), len(raw_data.hourly.relative_humidity_2m),
          len(raw_data.hourly.precipitation_probability), len(raw_data.hourly.precipitation),
          len(raw_data.hourly.weather_code)] AS lens
  FROM b
  UNION ALL
  SELECT source_file, metadata.location, 'daily', raw_data.daily IS NULL,
         [len(raw_data.daily.time), len(raw_data.daily.temperature_2m_max), len(raw_data.daily.temperature_2m_min),
          len(raw_data.daily.precipitation_sum), len(raw_data.daily.weather_code)]
  FROM b
), p AS (
  SELECT *, CASE WHEN block_null THEN 'block_null' WHEN list_count(lens) < len(lens) THEN 'array_null'
                 WHEN list_min(lens) <> list_max(lens) THEN 'length_mismatch' END AS problem
  FROM c)
SELECT source_file, location, block, problem,
       CASE WHEN NOT block_null THEN CAST(list_min(lens) AS INTEGER) END AS min_length,
       CASE WHEN NOT block_null THEN CAST(list_max(lens) AS INTEGER) END AS max_length
FROM p WHERE problem IS NOT NULL
"""

REPAIR_HOURLY_STORE_SQL = """
SELECT location, observation_timestamp, temperature_fahrenheit, humidity_percent, precipitation_inches,
       precipitation_probability_percent, weather_code, is_valid_temperature, is_valid_humidity,
       ingestion_timestamp, load_timestamp, silver_processing_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY location, observation_timestamp
        ORDER BY ingestion_timestamp DESC, load_timestamp DESC, silver_processing_timestamp DESC,
                 temperature_fahrenheit DESC, humidity_percent DESC, precipitation_inches DESC,
                 precipitation_probability_percent DESC, weather_code DESC, is_valid_temperature DESC,
                 is_valid_humidity DESC) AS rn
      FROM hourly_store)
WHERE rn = 1
"""

DAILY_HOURLY_CONSISTENCY_SQL = """
WITH fd AS ({daily}), fh AS ({hourly}),
hx AS (SELECT source_file, CAST(observation_timestamp AS DATE) AS d, max(temperature_fahrenheit) AS hmax,
              min(temperature_fahrenheit) AS hmin
       FROM fh WHERE temperature_fahrenheit IS NOT NULL GROUP BY ALL)
SELECT DISTINCT fd.source_file, fd.location, fd.forecast_date, fd.max_temperature_fahrenheit AS daily_max,
       hx.hmax AS hourly_max, fd.min_temperature_fahrenheit AS daily_min, hx.hmin AS hourly_min
FROM fd LEFT JOIN hx ON fd.source_file = hx.source_file AND CAST(fd.forecast_date AS DATE) = hx.d
WHERE hx.hmax IS DISTINCT FROM fd.max_temperature_fahrenheit OR hx.hmin IS DISTINCT FROM fd.min_temperature_fahrenheit
""".format(daily=FLATTEN_DAILY_SQL, hourly=FLATTEN_HOURLY_SQL)

_EXPECTATION_SQL = """
SELECT '{table}' AS table_name, '{expectation}' AS expectation, count(*) AS rows_checked,
       count(*) FILTER (NOT coalesce({rule}, false)) AS failing_rows, count(*) FILTER (NOT coalesce({rule}, false)) = 0 AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS copies FROM {table})"""

_HOURLY = {"table": "hourly_store", "key": "location, observation_timestamp"}
_DAILY = {"table": "daily_store", "key": "location, forecast_date"}
_TEMPERATURE = "coalesce(temperature_fahrenheit BETWEEN -50 AND 130, false)"
_HUMIDITY = "coalesce(humidity_percent BETWEEN 0 AND 100, false)"

TABLE_EXPECTATIONS_SQL = " UNION ALL ".join(_EXPECTATION_SQL.format(expectation=e, rule=r, **t) for t, e, r in [
    ({"table": "raw_forecasts", "key": "source_file"}, "unique_key", "copies = 1"),
    (_HOURLY, "unique_key", "copies = 1"),
    (_HOURLY, "location_present", "location IS NOT NULL"),
    (_HOURLY, "temperature_in_range", _TEMPERATURE),
    (_HOURLY, "humidity_in_range", _HUMIDITY),
    (_HOURLY, "flags_agree", f"is_valid_temperature = {_TEMPERATURE} AND is_valid_humidity = {_HUMIDITY}"),
    (_DAILY, "unique_key", "copies = 1"),
    (_DAILY, "location_present", "location IS NOT NULL"),
])
