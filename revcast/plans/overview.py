"""The overview of locations: one dashboard row each, the coming week's weather beside the week just past."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.rounding import rounded_difference, rounded_mean, rounded_sum, scaled
from revcast.functions.series import text_date
from revcast.operators import summaries
from revcast.plans import silver
from revcast.plans.gold import GOLD_DAILY_SQL
from revcast.session import run_clock, run_dir
from revcast.sources.tables import write_table

WEEK_DAYS = 7


def overview(hourly: DataFrame, at: _dt.datetime) -> DataFrame:
    """One row per named location of a silver hourly table.

    The coming week starts on the date of the location's latest fetch, and the past week ends the day before.  Means,
    extremes and sums are taken over the rounded daily rows; they are null where a week has none.
    """
    named = hourly.where(F.col("location").isNotNull())
    latest = named.groupBy("location").agg(F.max(text_date("ingestion_timestamp")).alias("latest_fetch"))
    days = latest.join(summaries.gold_daily(named, at), "location", "left")
    ahead = F.datediff("observation_date", "latest_fetch")
    coming, past = ahead.between(0, WEEK_DAYS - 1), ahead.between(-WEEK_DAYS, -1)

    def mean(week: Column) -> Column:
        temperature = F.when(week, scaled("avg_temperature"))
        return rounded_mean(F.sum(temperature), F.count(temperature), 1)

    weeks = days.groupBy("location", "latest_fetch").agg(
        mean(coming).alias("next_avg_temperature"),
        mean(past).alias("past_avg_temperature"),
        F.max(F.when(coming, F.col("max_temperature"))).alias("next_max_temperature"),
        F.min(F.when(coming, F.col("min_temperature"))).alias("next_min_temperature"),
        rounded_sum(F.sum(F.when(coming, scaled("total_precipitation"))), 2).alias("next_precipitation"),
        F.count_if(coming & F.col("is_hot_day")).alias("next_hot_days"),
        F.count_if(coming & F.col("is_rainy_day")).alias("next_rainy_days"),
    )
    return weeks.select(
        "location", "latest_fetch", "next_avg_temperature", "past_avg_temperature",
        rounded_difference("next_avg_temperature", "past_avg_temperature", 1).alias("avg_change"),
        "next_max_temperature", "next_min_temperature", "next_precipitation", "next_hot_days", "next_rainy_days",
    )


def location_overview(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Overwrite the overview table from the newest revisions of all forecasts and return it."""
    out_dir, at = out_dir or run_dir(spark, "location_overview"), run_clock(at)
    hourly = write_table(silver.silver_hourly_rebuild(spark, tables_dir, at), f"{out_dir}/_hourly")  # read twice
    return write_table(overview(hourly, at), f"{out_dir}/location_overview")


# Reference SQL (DuckDB) for the overview.
LOCATION_OVERVIEW_SQL = f"""
WITH rebuilt AS ({silver.SILVER_HOURLY_REBUILD_SQL}), gold AS ({GOLD_DAILY_SQL.replace("hourly_store", "rebuilt")}), latest AS (
  SELECT location, max(TRY_CAST(left(ingestion_timestamp, 10) AS DATE)) AS latest_fetch
  FROM rebuilt WHERE location IS NOT NULL GROUP BY location
), coming AS (
  SELECT location, CAST(sum(round(avg_temperature * 10)) AS BIGINT) AS t,
         count(avg_temperature) AS n, max(max_temperature) AS mx, min(min_temperature) AS mn,
         sum(CAST(total_precipitation AS DECIMAL(18,2))) AS p, count(*) FILTER (is_hot_day) AS hot, count(*) FILTER (is_rainy_day) AS rainy
  FROM gold JOIN latest USING (location) WHERE observation_date BETWEEN latest_fetch AND latest_fetch + 6 GROUP BY location
), past AS (
  SELECT location, CAST(sum(round(avg_temperature * 10)) AS BIGINT) AS t, count(avg_temperature) AS n
  FROM gold JOIN latest USING (location) WHERE observation_date BETWEEN latest_fetch - 7 AND latest_fetch - 1 GROUP BY location
), means AS (
  SELECT location, latest_fetch, mx, mn, p, hot, rainy,
         sign(coming.t) * ((2 * abs(coming.t) + coming.n) // (2 * coming.n)) / 10.0 AS next_avg,
         sign(past.t) * ((2 * abs(past.t) + past.n) // (2 * past.n)) / 10.0 AS past_avg
  FROM latest LEFT JOIN coming USING (location) LEFT JOIN past USING (location)
)
SELECT location, latest_fetch, next_avg AS next_avg_temperature, past_avg AS past_avg_temperature,
       CAST(round(CAST(next_avg AS DECIMAL(18,1)) - CAST(past_avg AS DECIMAL(18,1)), 1) AS DOUBLE) AS avg_change,
       mx AS next_max_temperature, mn AS next_min_temperature, CAST(p AS DOUBLE) AS next_precipitation,
       coalesce(hot, 0) AS next_hot_days, coalesce(rainy, 0) AS next_rainy_days
FROM means
"""
