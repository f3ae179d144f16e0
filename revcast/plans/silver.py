"""Silver layer: flatten bronze series, keep the newest revision, upsert.

Bronze keeps every revision of every forecast hour; silver keeps the newest
one per location and hour (hourly) or per location and date (daily).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast import schemas
from revcast.functions import rules
from revcast.functions.series import DAILY_TIME_FORMAT, HOURLY_TIME_FORMAT, parse_wall_clock, text_date, unnest_series, zip_series
from revcast.operators.merge import latest_per_key, upsert
from revcast.operators.projection import stamp
from revcast.plans import inputs
from revcast.session import run_clock, run_dir
from revcast.sources.tables import write_table

HOURLY_KEYS = ("location", "observation_timestamp")
DAILY_KEYS = ("location", "forecast_date")
#: Documents for each partition of hours: their hours, a few hundred bytes each, are sorted in a task's memory.
DOCUMENTS_A_PARTITION = 1 << 12


def flatten_hourly_rows(bronze: DataFrame, strict: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed, quality-flagged row per bronze document and hourly array position.

    Documents whose hourly block or any of its six arrays is null give no
    rows; shorter arrays are padded with nulls.  Invalid readings are kept
    and flagged.  ``carry`` names extra document columns kept on every row.
    """
    flat = unnest_series(
        bronze,
        "raw_data.hourly",
        schemas.HOURLY_FIELDS,
        keep=[
            "source_file",
            F.col("metadata.location").alias("location"),
            F.col("metadata.ingestion_timestamp").alias("ingestion_timestamp"),
            "load_timestamp",
            *carry,
        ],
        position="hour_index",
    )
    return _typed_hours(flat, strict, carry)


def _typed_hours(flat: DataFrame, strict: bool, carry: tuple[str, ...]) -> DataFrame:
    typed = flat.select(
        "source_file",
        "location",
        "ingestion_timestamp",
        "load_timestamp",
        *carry,
        "hour_index",
        parse_wall_clock("time", HOURLY_TIME_FORMAT, strict).alias("observation_timestamp"),
        F.col("temperature_2m").alias("temperature_fahrenheit"),
        F.col("relative_humidity_2m").alias("humidity_percent"),
        F.col("precipitation").alias("precipitation_inches"),
        F.col("precipitation_probability").alias("precipitation_probability_percent"),
        "weather_code",
    )
    return rules.flag_ranges(typed)


def hours_by_day(bronze: DataFrame, carry: tuple[str, ...] = (), newest: bool = False) -> DataFrame:
    """The rows of ``flatten_hourly_rows`` with their ``observation_date``, all of one location and date in one partition.

    Documents are cut into days and moved as such; their hours become rows afterwards.  That moves a document's own
    columns once a day instead of once an hour.  Windows and groups by ``hour_keys`` then move nothing.  The number of
    partitions grows with the documents, so that hours are sorted in memory however many there are.

    With ``newest`` a day is left out where a newer document gives the same times: each of its hours is revised there.
    """
    lifted = bronze.select(
        "source_file", F.col("metadata.location").alias("location"), F.col("metadata.ingestion_timestamp").alias("ingestion_timestamp"),
        "load_timestamp", *carry, *[F.col(f"raw_data.hourly.{name}").alias(f"_series_{name}") for name in schemas.HOURLY_FIELDS])
    series = [f"_series_{name}" for name in schemas.HOURLY_FIELDS]
    document = [c for c in lifted.columns if c not in series]
    whole = lifted.dropna(subset=series).withColumn("_length", F.greatest(*[F.size(c) for c in series])).where("_length > 0")

    def date_at(i: Column) -> Column:
        return F.substring(F.get("_series_time", i), 1, 10)

    starts = F.filter(F.sequence(F.lit(0), F.col("_length") - 1), lambda i: (i == 0) | ~date_at(i).eqNullSafe(date_at(i - 1)))
    runs = whole.withColumn("_starts", starts).select("*", F.posexplode("_starts").alias("_run", "_first"))
    length = F.coalesce(F.get("_starts", F.col("_run") + 1), F.col("_length")) - F.col("_first")
    # Without its date a day's list of times is nearly always the same text, which takes next to no room when it is moved.
    days = runs.select(*document, "_first", length.alias("_hours"), date_at(F.col("_first")).alias("_day"),
                       text_date(date_at(F.col("_first"))).alias("observation_date"),
                       *[F.slice(c, F.col("_first") + 1, length).alias(c) for c in series]).withColumn(
        "_series_time", F.transform("_series_time", lambda t: F.substring(t, 11, 1 << 30)))
    # The number is given, as a day's hours take far more room as rows than the size that Spark would merge partitions by.
    parts = max(int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-bronze.count() // DOCUMENTS_A_PARTITION))
    dealt = days.repartition(parts, "location", "observation_date")
    if newest:
        same_times = ("location", "observation_date", "_day", "_series_time", "_hours")
        dealt = latest_per_key(dealt, same_times, descending(("ingestion_timestamp", "load_timestamp", "source_file", "_first")))
    # Hours are picked out of each series by place, so a series that a job doesn't use isn't moved.
    hours = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("_hours") - 1)).alias("_place"))
    values = {name: F.get(f"_series_{name}", F.col("_place")) for name in schemas.HOURLY_FIELDS}
    values["time"] = F.concat("_day", values["time"])
    flat = hours.select(*document, "observation_date", (F.col("_first") + F.col("_place")).alias("hour_index"),
                        *[value.alias(name) for name, value in values.items()])
    return _typed_hours(flat, True, (*carry, "observation_date"))


def hour_keys(hours: DataFrame) -> tuple[str, ...]:
    """The columns that tell forecast hours apart, with the date that ``hours_by_day`` deals them out by."""
    return (*HOURLY_KEYS, "observation_date") if "observation_date" in hours.columns else HOURLY_KEYS


def flatten_daily_rows(bronze: DataFrame, strict: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per bronze document and daily array position; no quality flags."""
    flat = unnest_series(
        bronze,
        "raw_data.daily",
        schemas.DAILY_FIELDS,
        keep=[
            "source_file",
            F.col("metadata.location").alias("location"),
            F.col("metadata.ingestion_timestamp").alias("ingestion_timestamp"),
            "load_timestamp",
            *carry,
        ],
        position="day_index",
    )
    return flat.select(
        "source_file",
        "location",
        "ingestion_timestamp",
        "load_timestamp",
        *carry,
        "day_index",
        parse_wall_clock("time", DAILY_TIME_FORMAT, strict).alias("forecast_date"),
        F.col("temperature_2m_max").alias("max_temperature_fahrenheit"),
        F.col("temperature_2m_min").alias("min_temperature_fahrenheit"),
        F.col("precipitation_sum").alias("total_precipitation_inches"),
        "weather_code",
    )


# Newest-first orders: hourly revisions by fetch time, daily rows by load time.
HOURLY_NEWEST_FIRST = ("ingestion_timestamp", "load_timestamp", "source_file", "hour_index")
DAILY_NEWEST_FIRST = ("load_timestamp", "ingestion_timestamp", "source_file", "day_index")


def descending(names):
    """Sort columns, each descending (newest first)."""
    return [F.col(n).desc() for n in names]


def newest_hourly(flat_hourly: DataFrame, at: _dt.datetime) -> DataFrame:
    """The newest revision of each location and hour, as the 12 silver columns.

    Revisions rank by fetch time (ISO text), then load time, then file, so
    the result does not depend on file or row order.
    """
    kept = latest_per_key(flat_hourly, hour_keys(flat_hourly), descending(HOURLY_NEWEST_FIRST))
    return stamp(kept, "silver_processing_timestamp", at).select(*schemas.SILVER_HOURLY_COLUMNS)


def newest_daily(flat_daily: DataFrame, at: _dt.datetime) -> DataFrame:
    """The newest loaded forecast of each location and date, as the 8 silver columns.

    Daily rows rank by load time first; files loaded in one run share it, so
    fetch time and then file break the tie.
    """
    kept = latest_per_key(flat_daily, DAILY_KEYS, descending(DAILY_NEWEST_FIRST))
    return stamp(kept, "silver_processing_timestamp", at).select(*schemas.SILVER_DAILY_COLUMNS)


# Jobs over a tables folder -------------------------------------------------


def flatten_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze hourly array element as a flat, flagged row."""
    return flatten_hourly_rows(inputs.bronze(spark, tables_dir))


def flatten_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze daily array element as a flat row."""
    return flatten_daily_rows(inputs.bronze(spark, tables_dir))


def silver_hourly_rebuild(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    """Silver hourly rebuilt from all of bronze alone."""
    return newest_hourly(flatten_hourly_rows(inputs.bronze(spark, tables_dir)), run_clock(at))


def silver_daily_rebuild(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    """Silver daily rebuilt from all of bronze alone."""
    return newest_daily(flatten_daily_rows(inputs.bronze(spark, tables_dir)), run_clock(at))


def store_newest_hourly(bronze: DataFrame, out_dir: str, at: _dt.datetime) -> DataFrame:
    """Write the newest bronze hourly revisions, which an upsert reads twice."""
    buckets = int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    newest = newest_hourly(hours_by_day(bronze, newest=True), at).repartition(buckets, *HOURLY_KEYS)
    return write_table(newest, f"{out_dir}/_newest_hourly", HOURLY_KEYS)


def store_upsert(stored: DataFrame, newest: DataFrame, keys: tuple[str, str], path: str) -> DataFrame:
    """Upsert ``newest`` into a stored silver table and write it as the next version of the table at ``path``.

    The table is in buckets by its keys, so neither the match nor the write shuffles the stored rows.  The new rows are
    dealt out by bucket, which gives each bucket one more file at most.
    """
    buckets = int(newest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_table(upsert(stored, newest.repartition(buckets, *keys), keys), path, keys)


def store_refresh_hourly(bronze: DataFrame, store: DataFrame, out_dir: str, at: _dt.datetime) -> DataFrame:
    """Write the newest bronze hourly revisions once, then the upserted table; return the table.

    The newest revisions are the expensive part and the upsert reads them
    twice, so they are stored first (which also cuts the lineage).
    """
    source = store_newest_hourly(bronze, out_dir, at)
    return store_upsert(store.select(*schemas.SILVER_HOURLY_COLUMNS), source, HOURLY_KEYS, f"{out_dir}/silver_hourly")


def store_refresh_daily(bronze: DataFrame, store: DataFrame, out_dir: str, at: _dt.datetime) -> DataFrame:
    """Write the newest bronze daily rows once, then the upserted table; return the table."""
    source = write_table(newest_daily(flatten_daily_rows(bronze), at), f"{out_dir}/_newest_daily", DAILY_KEYS)
    return store_upsert(store.select(*schemas.SILVER_DAILY_COLUMNS), source, DAILY_KEYS, f"{out_dir}/silver_daily")


def silver_hourly_refresh(
    spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Upsert the newest bronze hourly revisions into the stored table and write the result."""
    out_dir = out_dir or run_dir(spark, "silver_hourly_refresh")
    return store_refresh_hourly(inputs.bronze(spark, tables_dir), inputs.hourly_store(spark, tables_dir), out_dir,
                                run_clock(at))


def silver_daily_refresh(
    spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Upsert the newest bronze daily rows into the stored table and write the result."""
    out_dir = out_dir or run_dir(spark, "silver_daily_refresh")
    return store_refresh_daily(inputs.bronze(spark, tables_dir), inputs.daily_store(spark, tables_dir), out_dir,
                               run_clock(at))


# Reference SQL (DuckDB) for the flattened hourly rows.  DuckDB's parallel
# unnest pads even a null list, so documents with a null block or array are
# filtered first; positions run to the longest array.
FLATTEN_HOURLY_SQL = """
WITH b AS (
  SELECT source_file, metadata.location AS location, metadata.ingestion_timestamp AS ingestion_timestamp,
         load_timestamp, raw_data.hourly AS h
  FROM raw_forecasts
  WHERE raw_data.hourly IS NOT NULL AND raw_data.hourly.time IS NOT NULL
    AND raw_data.hourly.temperature_2m IS NOT NULL AND raw_data.hourly.relative_humidity_2m IS NOT NULL
    AND raw_data.hourly.precipitation_probability IS NOT NULL AND raw_data.hourly.precipitation IS NOT NULL
    AND raw_data.hourly.weather_code IS NOT NULL
), e AS (
  SELECT b.*, g.i FROM b, generate_series(1, greatest(len(h.time), len(h.temperature_2m), len(h.relative_humidity_2m),
         len(h.precipitation_probability), len(h.precipitation), len(h.weather_code))) AS g(i)
)
SELECT source_file, location, ingestion_timestamp, load_timestamp, CAST(i - 1 AS INTEGER) AS hour_index,
       strptime(h.time[i], '%Y-%m-%dT%H:%M') AS observation_timestamp,
       h.temperature_2m[i] AS temperature_fahrenheit, h.relative_humidity_2m[i] AS humidity_percent,
       h.precipitation[i] AS precipitation_inches, h.precipitation_probability[i] AS precipitation_probability_percent,
       h.weather_code[i] AS weather_code,
       coalesce(h.temperature_2m[i] BETWEEN -50 AND 130, false) AS is_valid_temperature,
       coalesce(h.relative_humidity_2m[i] BETWEEN 0 AND 100, false) AS is_valid_humidity
FROM e
"""

# Reference SQL (DuckDB) for the flattened daily rows.
FLATTEN_DAILY_SQL = """
WITH b AS (
  SELECT source_file, metadata.location AS location, metadata.ingestion_timestamp AS ingestion_timestamp,
         load_timestamp, raw_data.daily AS d
  FROM raw_forecasts
  WHERE raw_data.daily IS NOT NULL AND raw_data.daily.time IS NOT NULL
    AND raw_data.daily.temperature_2m_max IS NOT NULL AND raw_data.daily.temperature_2m_min IS NOT NULL
    AND raw_data.daily.precipitation_sum IS NOT NULL AND raw_data.daily.weather_code IS NOT NULL
), e AS (
  SELECT b.*, g.i FROM b, generate_series(1, greatest(len(d.time), len(d.temperature_2m_max), len(d.temperature_2m_min),
         len(d.precipitation_sum), len(d.weather_code))) AS g(i)
)
SELECT source_file, location, ingestion_timestamp, load_timestamp, CAST(i - 1 AS INTEGER) AS day_index,
       strptime(d.time[i], '%Y-%m-%d') AS forecast_date,
       d.temperature_2m_max[i] AS max_temperature_fahrenheit, d.temperature_2m_min[i] AS min_temperature_fahrenheit,
       d.precipitation_sum[i] AS total_precipitation_inches, d.weather_code[i] AS weather_code
FROM e
"""

# Reference SQL (DuckDB) for the newest revision per location and hour, without the run clock.
SILVER_HOURLY_REBUILD_SQL = f"""
WITH f AS ({FLATTEN_HOURLY_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY location, observation_timestamp
            ORDER BY ingestion_timestamp DESC, load_timestamp DESC, source_file DESC, hour_index DESC) AS rn
  FROM f)
SELECT location, observation_timestamp, temperature_fahrenheit, humidity_percent, precipitation_inches,
       precipitation_probability_percent, weather_code, is_valid_temperature, is_valid_humidity,
       ingestion_timestamp, load_timestamp
FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB) for the newest loaded daily forecast per location and date, without the run clock.
SILVER_DAILY_REBUILD_SQL = f"""
WITH f AS ({FLATTEN_DAILY_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY location, forecast_date
            ORDER BY load_timestamp DESC, ingestion_timestamp DESC, source_file DESC, day_index DESC) AS rn
  FROM f)
SELECT location, load_timestamp, forecast_date, max_temperature_fahrenheit, min_temperature_fahrenheit,
       total_precipitation_inches, weather_code
FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB) for the stored hourly table after the upsert (plain key equality), without the clock.
SILVER_HOURLY_REFRESH_SQL = f"""
WITH s AS ({SILVER_HOURLY_REBUILD_SQL})
SELECT t.location, t.observation_timestamp, t.temperature_fahrenheit, t.humidity_percent, t.precipitation_inches,
       t.precipitation_probability_percent, t.weather_code, t.is_valid_temperature, t.is_valid_humidity,
       t.ingestion_timestamp, t.load_timestamp
FROM hourly_store t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.location = t.location AND s.observation_timestamp = t.observation_timestamp)
UNION ALL
SELECT * FROM s
"""

# Reference SQL (DuckDB) for the stored daily table after the upsert (plain key equality), without the clock.
SILVER_DAILY_REFRESH_SQL = f"""
WITH s AS ({SILVER_DAILY_REBUILD_SQL})
SELECT t.location, t.load_timestamp, t.forecast_date, t.max_temperature_fahrenheit, t.min_temperature_fahrenheit,
       t.total_precipitation_inches, t.weather_code
FROM daily_store t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.location = t.location AND s.forecast_date = t.forecast_date)
UNION ALL
SELECT * FROM s
"""
