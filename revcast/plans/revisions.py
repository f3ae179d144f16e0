"""Revision analyses: versions, as-of reconstruction, convergence of forecasts.

A forecast hour is revised by every later document that covers it.  These
jobs keep all revisions from bronze and measure how they relate.  Every
window here is partitioned by location and forecast hour (or date), so a
partition holds one key's revisions, never a whole location.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.functions.rounding import rounded_difference
from revcast.functions.series import text_date
from revcast.operators.merge import latest_per_key
from revcast.plans import inputs
from revcast.plans.silver import (
    FLATTEN_DAILY_SQL, FLATTEN_HOURLY_SQL, HOURLY_KEYS, SILVER_HOURLY_REBUILD_SQL, flatten_daily_rows,
    flatten_hourly_rows, hour_keys, hours_by_day, store_newest_hourly,
)
from revcast.session import run_clock, run_dir

AS_OF = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
MEASURES = ["temperature_fahrenheit", "humidity_percent", "precipitation_inches",
            "precipitation_probability_percent", "weather_code"]


def version_hours(flat_hourly: DataFrame) -> DataFrame:
    """Versions of each forecast hour with the fetch-time interval in which each was newest.

    One row per (location, hour, fetch time) is kept (latest load, then file);
    that step limits each key before its shuffle, so repeated copies of a
    document are dropped where they are read.
    """
    per_fetch = latest_per_key(
        flat_hourly,
        (*hour_keys(flat_hourly), "ingestion_timestamp"),
        [F.col("load_timestamp").desc(), F.col("source_file").desc(), F.col("hour_index").desc()],
    )
    w = Window.partitionBy(*hour_keys(flat_hourly)).orderBy("ingestion_timestamp")
    return per_fetch.select(
        *hour_keys(flat_hourly),
        F.row_number().over(w).alias("version"),
        F.col("ingestion_timestamp").alias("valid_from"),
        F.lead("ingestion_timestamp", 1).over(w).alias("valid_to"),
        "temperature_fahrenheit",
        "humidity_percent",
        "precipitation_inches",
        "is_valid_temperature",
    )


def churn_by_fetch_day(flat_hourly: DataFrame) -> DataFrame:
    """Per location and fetch day: hours revised, hours whose temperature changed, mean absolute change.

    The mean is over pairs of successive versions whose temperatures are both valid.  The previous version comes from a
    window over the same (location, hour) partitioning, so no extra shuffle.
    """
    versions = version_hours(flat_hourly)
    w = Window.partitionBy(*hour_keys(versions)).orderBy("version")
    both_valid = F.col("is_valid_temperature") & F.lag("is_valid_temperature", 1).over(w)
    revised = versions.withColumn("_prev", F.lag("temperature_fahrenheit", 1).over(w)).withColumn("_valid", both_valid)
    revised = revised.where(F.col("version") > 1)
    return revised.groupBy("location", text_date("valid_from").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("revised_hours"),
        F.count_if(~F.col("temperature_fahrenheit").eqNullSafe(F.col("_prev"))).alias("changed_hours"),
        F.avg(F.when(F.col("_valid"), F.abs(F.col("temperature_fahrenheit") - F.col("_prev")))).alias("mean_abs_change"),
    )


def hourly_as_of(flat_hourly: DataFrame, as_of: _dt.datetime = AS_OF, carry: tuple[str, ...] = ()) -> DataFrame:
    """The hourly forecast as known at ``as_of``: the newest revision fetched no later.

    Fetch times are ISO text without zone, read as UTC; text that does not
    parse is excluded.  The filter is on document columns, so it runs before
    the arrays are exploded.  ``carry`` names further columns to keep.
    """
    as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    fetched = F.col("ingestion_timestamp").try_cast("timestamp_ntz")
    candidates = flat_hourly.withColumn("_fetched", fetched).where(
        F.col("_fetched") <= F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    )
    kept = latest_per_key(
        candidates,
        hour_keys(candidates),
        [F.col("_fetched").desc(), F.col("load_timestamp").desc(), F.col("source_file").desc(),
         F.col("hour_index").desc()],
    )
    return kept.select("location", "observation_timestamp", *MEASURES, "ingestion_timestamp", *carry)


def revision_stats(flat_hourly: DataFrame) -> DataFrame:
    """Per location and hour: revision counts and how far the valid temperature moved."""
    valid = F.col("is_valid_temperature")
    temp = F.col("temperature_fahrenheit")
    stats = flat_hourly.groupBy(*hour_keys(flat_hourly)).agg(
        F.count_distinct("ingestion_timestamp").alias("revisions"),
        F.count(F.lit(1)).alias("rows"),
        F.min("ingestion_timestamp").alias("first_fetch"),
        F.max("ingestion_timestamp").alias("last_fetch"),
        F.max(F.when(valid, temp)).alias("_tmax"),
        F.min(F.when(valid, temp)).alias("_tmin"),
        # Least fetch time, greatest temperature on ties: minimise (fetch, -temperature).
        F.min(F.when(valid, F.struct(F.col("ingestion_timestamp").alias("f"), (-temp).alias("t")))).alias("_first"),
        F.max(F.when(valid, F.struct(F.col("ingestion_timestamp").alias("f"), temp.alias("t")))).alias("_last"),
    )
    return stats.select(
        *HOURLY_KEYS,
        "revisions",
        "rows",
        "first_fetch",
        "last_fetch",
        rounded_difference("_tmax", "_tmin", 1).alias("temp_spread"),
        (-F.col("_first.t")).alias("first_temperature"),
        F.col("_last.t").alias("last_temperature"),
        rounded_difference(F.col("_last.t"), -F.col("_first.t"), 1).alias("final_minus_first"),
    )


def _error_by_lead(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("location", "lead_day").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("_abs_error").alias("mean_abs_error"),
        F.max("_abs_error").alias("max_abs_error"),
    )


def _pairs_with_final(rows: DataFrame, keys: tuple[str, ...], final: DataFrame, value: str, lead_day) -> DataFrame:
    """Each row whose fetch time is before its key's final one, with its lead day and absolute error.

    The final value per key is an aggregation (partial before the shuffle)
    joined back on the key; adaptive execution can split that join when one
    key holds many rows, which a window over the key could not.
    """
    joined = rows.join(final, list(keys))
    return joined.where(F.col("ingestion_timestamp") < F.col("_final.f")).select(
        "location", lead_day.alias("lead_day"), F.abs(F.col(value) - F.col("_final.t")).alias("_abs_error")
    )


def hourly_convergence(flat_hourly: DataFrame) -> DataFrame:
    """Per location and lead day: how far earlier hourly forecasts were from the final revision."""
    rows = flat_hourly.where(F.col("is_valid_temperature") & F.col("location").isNotNull())
    final = rows.groupBy(*HOURLY_KEYS).agg(
        F.max(F.struct(F.col("ingestion_timestamp").alias("f"), F.col("temperature_fahrenheit").alias("t"))).alias(
            "_final"))
    lead_day = F.datediff(F.to_date("observation_timestamp"), text_date("ingestion_timestamp"))
    return _error_by_lead(_pairs_with_final(rows, HOURLY_KEYS, final, "temperature_fahrenheit", lead_day))


def daily_max_convergence(flat_daily: DataFrame) -> DataFrame:
    """Per location and lead day: how far earlier daily maxima were from the newest loaded one."""
    keys = ("location", "forecast_date")
    rows = flat_daily.where(F.col("location").isNotNull() & F.col("max_temperature_fahrenheit").isNotNull())
    final = rows.groupBy(*keys).agg(F.max(F.struct(
        F.col("load_timestamp").alias("l"), F.col("ingestion_timestamp").alias("f"), F.col("source_file").alias("s"),
        F.col("day_index").alias("i"), F.col("max_temperature_fahrenheit").alias("t"),
    )).alias("_final"))
    lead_day = F.datediff(F.to_date("forecast_date"), text_date("ingestion_timestamp"))
    return _error_by_lead(_pairs_with_final(rows, keys, final, "max_temperature_fahrenheit", lead_day))


def summarize_upsert(source: DataFrame, store: DataFrame) -> DataFrame:
    """Per location, what an hourly upsert would insert, replace, change and leave untouched.

    Store rows are left-joined with the source (whose keys are unique), and
    source rows anti-joined with the store's keys, both on plain key
    equality, so null locations never match, exactly as in the upsert.  Both
    joins can be split by adaptive execution when a key is hot.
    """
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in ["location", "observation_timestamp", *MEASURES]],
                      F.lit(True).alias("s_present"))
    cond = (store["location"] == s["s_location"]) & (store["observation_timestamp"] == s["s_observation_timestamp"])
    matched = F.col("s_present").isNotNull()
    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"s_{m}"))
    stored = store.join(s, cond, "left").groupBy("location").agg(
        F.lit(0).cast("long").alias("inserted"),
        F.count_if(matched).alias("replaced"),
        F.count_if(matched & differs).alias("changed"),
        F.count_if(~matched).alias("untouched"),
    )
    store_keys = store.select(F.col("location").alias("_t_location"),
                              F.col("observation_timestamp").alias("_t_observation_timestamp")).distinct()
    new_cond = (s["s_location"] == store_keys["_t_location"]) & (
        s["s_observation_timestamp"] == store_keys["_t_observation_timestamp"])
    inserted = s.join(store_keys, new_cond, "left_anti").groupBy(F.col("s_location").alias("location")).agg(
        F.count(F.lit(1)).alias("inserted"), F.lit(0).cast("long").alias("replaced"),
        F.lit(0).cast("long").alias("changed"), F.lit(0).cast("long").alias("untouched"),
    )
    return stored.unionByName(inserted).groupBy("location").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("inserted", "replaced", "changed", "untouched")]
    )


# Jobs over a tables folder -------------------------------------------------


def hourly_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every forecast hour with their validity intervals."""
    return version_hours(hours_by_day(inputs.bronze(spark, tables_dir))).drop("observation_date")


def revision_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each day's documents revised the forecasts already held, per location."""
    return churn_by_fetch_day(hours_by_day(inputs.bronze(spark, tables_dir)))


def forecast_as_of(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The hourly forecast as it was known at ``as_of``."""
    return hourly_as_of(flatten_hourly_rows(inputs.bronze(spark, tables_dir)), as_of)


def hourly_revision_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision counts and temperature movement per forecast hour."""
    return revision_stats(hours_by_day(inputs.bronze(spark, tables_dir)))


def lead_time_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly forecast error against the final revision, by lead day."""
    return hourly_convergence(flatten_hourly_rows(inputs.bronze(spark, tables_dir)))


def daily_max_revision_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily maximum error against the newest loaded forecast, by lead day."""
    return daily_max_convergence(flatten_daily_rows(inputs.bronze(spark, tables_dir)))


def upsert_change_summary(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    """What the silver hourly upsert would do, per location.

    The newest revisions are compared twice, so they are stored first, as the upsert itself does.
    """
    source = store_newest_hourly(inputs.bronze(spark, tables_dir), run_dir(spark, "upsert_change_summary"), run_clock(at))
    return summarize_upsert(source, inputs.hourly_store(spark, tables_dir))




# Reference SQL (DuckDB) for the jobs above.
HOURLY_VERSIONS_SQL = f"""
WITH f AS ({FLATTEN_HOURLY_SQL}), k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location, observation_timestamp, ingestion_timestamp
                 ORDER BY load_timestamp DESC, source_file DESC, hour_index DESC) AS rn FROM f) WHERE rn = 1)
SELECT location, observation_timestamp,
       CAST(row_number() OVER w AS INTEGER) AS version, ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER w AS valid_to,
       temperature_fahrenheit, humidity_percent, precipitation_inches, is_valid_temperature
FROM k WINDOW w AS (PARTITION BY location, observation_timestamp ORDER BY ingestion_timestamp)
"""

REVISION_CHURN_SQL = f"""
WITH v AS ({HOURLY_VERSIONS_SQL}), l AS (
  SELECT *, lag(temperature_fahrenheit) OVER (PARTITION BY location, observation_timestamp ORDER BY version) AS prev,
         is_valid_temperature AND lag(is_valid_temperature) OVER (PARTITION BY location, observation_timestamp ORDER BY version) AS both_valid
  FROM v)
SELECT location, TRY_CAST(left(valid_from, 10) AS DATE) AS fetch_date, count(*) AS revised_hours,
       count(*) FILTER (WHERE temperature_fahrenheit IS DISTINCT FROM prev) AS changed_hours,
       avg(abs(temperature_fahrenheit - prev)) FILTER (WHERE both_valid) AS mean_abs_change
FROM l WHERE version > 1 GROUP BY ALL
"""

FORECAST_AS_OF_SQL = f"""
WITH f AS ({FLATTEN_HOURLY_SQL}), c AS (
  SELECT *, TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS fetched FROM f),
k AS (SELECT *, row_number() OVER (PARTITION BY location, observation_timestamp
        ORDER BY fetched DESC, load_timestamp DESC, source_file DESC, hour_index DESC) AS rn
      FROM c WHERE fetched <= TIMESTAMP '2025-01-01 00:00:00')
SELECT location, observation_timestamp, temperature_fahrenheit, humidity_percent, precipitation_inches,
       precipitation_probability_percent, weather_code, ingestion_timestamp
FROM k WHERE rn = 1
"""

HOURLY_REVISION_STATS_SQL = f"""
WITH f AS ({FLATTEN_HOURLY_SQL}), g AS (
  SELECT location, observation_timestamp, count(DISTINCT ingestion_timestamp) AS revisions, count(*) AS rows,
         min(ingestion_timestamp) AS first_fetch, max(ingestion_timestamp) AS last_fetch,
         max(temperature_fahrenheit) FILTER (WHERE is_valid_temperature) AS tmax,
         min(temperature_fahrenheit) FILTER (WHERE is_valid_temperature) AS tmin,
         arg_min(temperature_fahrenheit, (ingestion_timestamp, -temperature_fahrenheit))
           FILTER (WHERE is_valid_temperature) AS first_temperature,
         arg_max(temperature_fahrenheit, (ingestion_timestamp, temperature_fahrenheit))
           FILTER (WHERE is_valid_temperature) AS last_temperature
  FROM f GROUP BY ALL)
SELECT location, observation_timestamp, revisions, rows, first_fetch, last_fetch,
       CAST(round(CAST(tmax AS DECIMAL(18,4)) - CAST(tmin AS DECIMAL(18,4)), 1) AS DOUBLE) AS temp_spread,
       first_temperature, last_temperature,
       CAST(round(CAST(last_temperature AS DECIMAL(18,4)) - CAST(first_temperature AS DECIMAL(18,4)), 1) AS DOUBLE)
         AS final_minus_first
FROM g
"""

LEAD_TIME_CONVERGENCE_SQL = f"""
WITH f AS (SELECT * FROM ({FLATTEN_HOURLY_SQL}) WHERE is_valid_temperature AND location IS NOT NULL),
fin AS (SELECT location, observation_timestamp, max(ingestion_timestamp) AS ff FROM f GROUP BY ALL),
fin2 AS (SELECT f.location, f.observation_timestamp, fin.ff, max(f.temperature_fahrenheit) AS ft
         FROM f JOIN fin ON f.location = fin.location AND f.observation_timestamp = fin.observation_timestamp
                        AND f.ingestion_timestamp = fin.ff GROUP BY ALL),
p AS (SELECT f.location, CAST(date_diff('day', TRY_CAST(left(f.ingestion_timestamp, 10) AS DATE),
               CAST(f.observation_timestamp AS DATE)) AS INTEGER) AS lead_day, abs(f.temperature_fahrenheit - fin2.ft) AS e
      FROM f JOIN fin2 ON f.location = fin2.location AND f.observation_timestamp = fin2.observation_timestamp
      WHERE f.ingestion_timestamp < fin2.ff)
SELECT location, lead_day, count(*) AS pairs, avg(e) AS mean_abs_error, max(e) AS max_abs_error
FROM p GROUP BY ALL
"""

DAILY_MAX_REVISION_BY_LEAD_SQL = f"""
WITH f AS (SELECT * FROM ({FLATTEN_DAILY_SQL}) WHERE location IS NOT NULL AND max_temperature_fahrenheit IS NOT NULL),
fin AS (SELECT * FROM (SELECT location, forecast_date, ingestion_timestamp AS ff, max_temperature_fahrenheit AS ft,
          row_number() OVER (PARTITION BY location, forecast_date
            ORDER BY load_timestamp DESC, ingestion_timestamp DESC, source_file DESC, day_index DESC) AS rn FROM f)
        WHERE rn = 1),
p AS (SELECT f.location, CAST(date_diff('day', TRY_CAST(left(f.ingestion_timestamp, 10) AS DATE),
               CAST(f.forecast_date AS DATE)) AS INTEGER) AS lead_day, abs(f.max_temperature_fahrenheit - fin.ft) AS e
      FROM f JOIN fin ON f.location = fin.location AND f.forecast_date = fin.forecast_date
      WHERE f.ingestion_timestamp < fin.ff)
SELECT location, lead_day, count(*) AS pairs, avg(e) AS mean_abs_error, max(e) AS max_abs_error
FROM p GROUP BY ALL
"""

UPSERT_CHANGE_SUMMARY_SQL = f"""
WITH s AS ({SILVER_HOURLY_REBUILD_SQL}), j AS (
  SELECT coalesce(t.location, s.location) AS location, t.observation_timestamp IS NOT NULL AS tp,
         s.observation_timestamp IS NOT NULL AS sp,
         (t.temperature_fahrenheit IS DISTINCT FROM s.temperature_fahrenheit
          OR t.humidity_percent IS DISTINCT FROM s.humidity_percent
          OR t.precipitation_inches IS DISTINCT FROM s.precipitation_inches
          OR t.precipitation_probability_percent IS DISTINCT FROM s.precipitation_probability_percent
          OR t.weather_code IS DISTINCT FROM s.weather_code) AS differs
  FROM hourly_store t FULL OUTER JOIN s
    ON t.location = s.location AND t.observation_timestamp = s.observation_timestamp)
SELECT location, count(*) FILTER (WHERE NOT tp) AS inserted, count(*) FILTER (WHERE tp AND sp) AS replaced,
       count(*) FILTER (WHERE tp AND sp AND differs) AS changed, count(*) FILTER (WHERE NOT sp) AS untouched
FROM j GROUP BY ALL
"""
