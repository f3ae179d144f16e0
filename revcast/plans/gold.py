"""Gold layer: daily and weekly summaries, rollups and the reports over them.

Gold is always recomputed in full from silver hourly, because the trend
columns (day number, previous-day change) depend on a location's whole
history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from revcast.operators import reports, summaries
from revcast.plans import inputs
from revcast.session import run_clock, run_dir
from revcast.sources.tables import write_table


def gold_daily_from_store(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    """Gold daily rows computed from the stored silver hourly table."""
    return summaries.gold_daily(inputs.hourly_store(spark, tables_dir), run_clock(at))


def gold_weekly_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold weekly rows rolled up from the gold daily rows of the stored hourly table."""
    return summaries.weekly_rollup(gold_daily_from_store(spark, tables_dir))


def gold_daily_summary(
    spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Fully overwrite the gold daily table from silver hourly and return it."""
    out_dir = out_dir or run_dir(spark, "gold_daily_summary")
    return write_table(gold_daily_from_store(spark, tables_dir, at), f"{out_dir}/gold_daily")


def gold_weekly_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fully overwrite the gold weekly table from the gold daily rows and return it."""
    out_dir = out_dir or run_dir(spark, "gold_weekly_summary")
    return write_table(gold_weekly_from_store(spark, tables_dir), f"{out_dir}/gold_weekly")


def hottest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three hottest days across all locations."""
    return reports.hottest_days(gold_daily_from_store(spark, tables_dir))


def largest_swings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest day-over-day changes of the daily average."""
    return reports.largest_swings(gold_daily_from_store(spark, tables_dir))


def all_swings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known day-over-day change, largest first."""
    return reports.all_swings(gold_daily_from_store(spark, tables_dir))


def rainy_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainy days, wettest first."""
    return reports.rainy_days(gold_daily_from_store(spark, tables_dir))


def weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All weekly summaries in week order."""
    return reports.weekly_report(gold_weekly_from_store(spark, tables_dir))


def hottest_days_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's three hottest days."""
    return reports.hottest_days_per_location(gold_daily_from_store(spark, tables_dir))


def hottest_location_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hottest location (ties included) of every date."""
    return reports.hottest_location_per_day(gold_daily_from_store(spark, tables_dir))


def daily_trend_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold day with its neighbours' averages."""
    return reports.daily_trend_neighbors(gold_daily_from_store(spark, tables_dir))


def hot_day_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive hot days per location."""
    return reports.hot_day_streaks(gold_daily_from_store(spark, tables_dir))


def weather_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat and rain alerts from the gold flags."""
    return reports.weather_alerts(gold_daily_from_store(spark, tables_dir))


def temperature_category_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per temperature category and location."""
    return reports.temperature_category_days(gold_daily_from_store(spark, tables_dir))


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month rollup of the gold daily rows."""
    return summaries.monthly_rollup(gold_daily_from_store(spark, tables_dir))


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of the weekly average."""
    return reports.week_over_week_change(gold_weekly_from_store(spark, tables_dir))


def daily_store_vs_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily extremes reconciled with gold daily extremes."""
    return reports.daily_store_vs_gold(gold_daily_from_store(spark, tables_dir), inputs.daily_store(spark, tables_dir))


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recent stored hours."""
    return reports.latest_observations(inputs.hourly_store(spark, tables_dir))


def forecast_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily forecasts by date."""
    return reports.forecast_listing(inputs.daily_store(spark, tables_dir))


def load_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five bronze rows to confirm a load."""
    return reports.load_manifest(inputs.bronze(spark, tables_dir))


# Reference SQL (DuckDB) for the gold daily rows over ``hourly_store``, without
# the run clock.  Means and sums use whole 1e-4 units and round once, halves
# away from zero, exactly as the Spark plan does.
GOLD_DAILY_SQL = """
WITH v AS (
  SELECT location, CAST(observation_timestamp AS DATE) AS observation_date,
         temperature_fahrenheit, humidity_percent,
         CAST(round(temperature_fahrenheit * 10000) AS BIGINT) AS t,
         CAST(round(humidity_percent * 10000) AS BIGINT) AS h,
         CAST(round(precipitation_inches * 10000) AS BIGINT) AS p
  FROM hourly_store WHERE is_valid_temperature
), s AS (
  SELECT location, observation_date,
         CAST(sum(t) AS BIGINT) AS ts, count(t) AS tn,
         min(temperature_fahrenheit) AS tmin, max(temperature_fahrenheit) AS tmax,
         CAST(sum(h) AS BIGINT) AS hs, count(h) AS hn,
         min(humidity_percent) AS min_humidity, max(humidity_percent) AS max_humidity,
         CAST(sum(p) AS BIGINT) AS ps, count(*) AS num_observations
  FROM v GROUP BY location, observation_date
), d AS (
  SELECT location, observation_date,
         sign(ts) * ((2 * abs(ts) + 1000 * tn) // (2000 * tn)) / 10.0 AS avg_temperature,
         CAST(round(CAST(tmin AS DECIMAL(18,4)), 1) AS DOUBLE) AS min_temperature,
         CAST(round(CAST(tmax AS DECIMAL(18,4)), 1) AS DOUBLE) AS max_temperature,
         CASE WHEN hn > 0 THEN sign(hs) * ((2 * abs(hs) + 1000 * hn) // (2000 * hn)) / 10.0 END AS avg_humidity,
         min_humidity, max_humidity,
         sign(ps) * ((2 * abs(ps) + 100) // 200) / 100.0 AS total_precipitation,
         num_observations
  FROM s
), w AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY location ORDER BY observation_date) AS INTEGER) AS day_number,
         lag(avg_temperature) OVER (PARTITION BY location ORDER BY observation_date) AS prev_avg
  FROM d
)
SELECT location, observation_date, day_number, avg_temperature, min_temperature, max_temperature,
       CAST(round(CAST(max_temperature AS DECIMAL(18,4)) - CAST(min_temperature AS DECIMAL(18,4)), 1) AS DOUBLE)
         AS temperature_range,
       CASE WHEN avg_temperature >= 90 THEN 'Very Hot' WHEN avg_temperature >= 80 THEN 'Hot'
            WHEN avg_temperature >= 70 THEN 'Warm' WHEN avg_temperature >= 60 THEN 'Mild' ELSE 'Cool' END
         AS temperature_category,
       CAST(round(CAST(avg_temperature AS DECIMAL(18,4)) - CAST(prev_avg AS DECIMAL(18,4)), 1) AS DOUBLE)
         AS temp_change_from_prev_day,
       avg_humidity, min_humidity, max_humidity, total_precipitation,
       coalesce(max_temperature >= 95, false) AS is_hot_day,
       coalesce(total_precipitation > 0.1, false) AS is_rainy_day,
       num_observations
FROM w
"""

# Reference SQL (DuckDB) for the gold weekly rows, rolled up from GOLD_DAILY_SQL.
GOLD_WEEKLY_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL}), k AS (
  SELECT *, CAST(year(observation_date) AS INTEGER) AS year, CAST(weekofyear(observation_date) AS INTEGER) AS week_of_year,
         CAST(date_trunc('week', observation_date) AS TIMESTAMP) AS week_start_date,
         CAST(round(avg_temperature * 10000) AS BIGINT) AS t, CAST(round(avg_humidity * 10000) AS BIGINT) AS h,
         CAST(round(total_precipitation * 10000) AS BIGINT) AS p
  FROM gold
), s AS (
  SELECT location, year, week_of_year, week_start_date,
         CAST(sum(t) AS BIGINT) AS ts, count(t) AS tn, min(min_temperature) AS mn, max(max_temperature) AS mx,
         CAST(sum(h) AS BIGINT) AS hs, count(h) AS hn, CAST(sum(p) AS BIGINT) AS ps, count(observation_date) AS n
  FROM k GROUP BY location, year, week_of_year, week_start_date
)
SELECT location, year, week_of_year, week_start_date,
       sign(ts) * ((2 * abs(ts) + 1000 * tn) // (2000 * tn)) / 10.0 AS weekly_avg_temperature,
       mn AS weekly_min_temperature, mx AS weekly_max_temperature,
       CASE WHEN hn > 0 THEN sign(hs) * ((2 * abs(hs) + 1000 * hn) // (2000 * hn)) / 10.0 END AS weekly_avg_humidity,
       sign(ps) * ((2 * abs(ps) + 100) // 200) / 100.0 AS weekly_total_precipitation,
       n AS num_days_in_week
FROM s
"""

# Reference SQL (DuckDB) for the three hottest days.
HOTTEST_DAYS_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL})
SELECT location, observation_date, avg_temperature, max_temperature, temperature_category, is_hot_day
FROM gold ORDER BY max_temperature DESC, location ASC NULLS FIRST, observation_date ASC LIMIT 3
"""

# Reference SQL (DuckDB) for the reports over the gold daily and weekly rows.
LARGEST_SWINGS_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL})
SELECT location, observation_date, day_number, avg_temperature, temp_change_from_prev_day
FROM gold WHERE temp_change_from_prev_day IS NOT NULL
ORDER BY abs(temp_change_from_prev_day) DESC, location ASC NULLS FIRST, observation_date ASC LIMIT 3
"""

ALL_SWINGS_REPORT_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL})
SELECT location, observation_date, temperature_range, temp_change_from_prev_day
FROM gold WHERE temp_change_from_prev_day IS NOT NULL
ORDER BY abs(temp_change_from_prev_day) DESC, location ASC NULLS FIRST, observation_date ASC
"""

RAINY_DAYS_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL})
SELECT location, observation_date, total_precipitation, avg_temperature, avg_humidity
FROM gold WHERE is_rainy_day
ORDER BY total_precipitation DESC, location ASC NULLS FIRST, observation_date ASC
"""

WEEKLY_REPORT_SQL = f"""
WITH weekly AS ({GOLD_WEEKLY_SQL})
SELECT location, year, week_start_date, weekly_avg_temperature, weekly_min_temperature, weekly_max_temperature,
       weekly_total_precipitation
FROM weekly ORDER BY week_start_date ASC, location ASC NULLS FIRST, year ASC
"""

HOTTEST_DAYS_PER_LOCATION_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL}), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY max_temperature DESC, observation_date ASC)
         AS INTEGER) AS rank FROM gold)
SELECT location, rank, observation_date, max_temperature, avg_temperature, temperature_category
FROM r WHERE rank <= 3
"""

HOTTEST_LOCATION_PER_DAY_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL}), named AS (SELECT * FROM gold WHERE location IS NOT NULL),
d AS (SELECT observation_date, max(avg_temperature) AS best, count(*) AS locations_reporting
      FROM named GROUP BY observation_date)
SELECT n.observation_date, n.location, n.avg_temperature, d.locations_reporting
FROM named n JOIN d ON n.observation_date = d.observation_date AND n.avg_temperature = d.best
"""

DAILY_TREND_NEIGHBORS_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL}), n AS (
  SELECT location, observation_date,
         CAST(row_number() OVER (PARTITION BY location ORDER BY observation_date) AS INTEGER) AS day_number,
         avg_temperature,
         lag(avg_temperature) OVER (PARTITION BY location ORDER BY observation_date) AS prev_day_avg_temp,
         lead(avg_temperature) OVER (PARTITION BY location ORDER BY observation_date) AS next_day_avg_temp
  FROM gold)
SELECT *, CAST(round(CAST(avg_temperature AS DECIMAL(18,4)) - CAST(prev_day_avg_temp AS DECIMAL(18,4)), 1) AS DOUBLE)
          AS temp_change_from_prev_day
FROM n
"""

HOT_DAY_STREAKS_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL}), h AS (
  SELECT location, observation_date,
         observation_date - CAST(row_number() OVER (PARTITION BY location ORDER BY observation_date) AS INTEGER) AS run
  FROM gold WHERE location IS NOT NULL AND is_hot_day)
SELECT location, min(observation_date) AS streak_start, max(observation_date) AS streak_end,
       CAST(count(*) AS INTEGER) AS days
FROM h GROUP BY location, run
"""

WEATHER_ALERTS_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL})
SELECT location, observation_date,
       CASE WHEN is_hot_day AND is_rainy_day THEN 'heat_and_rain' WHEN is_hot_day THEN 'heat' ELSE 'rain' END
         AS alert_type,
       max_temperature, total_precipitation
FROM gold WHERE is_hot_day OR is_rainy_day
"""

TEMPERATURE_CATEGORY_DAYS_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL}), c AS (
  SELECT location, temperature_category, count(*) AS days FROM gold GROUP BY location, temperature_category)
SELECT location, temperature_category, days,
       days / CAST(sum(days) OVER (PARTITION BY location) AS DOUBLE) AS share
FROM c
"""

MONTHLY_ROLLUP_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL}), k AS (
  SELECT *, CAST(year(observation_date) AS INTEGER) AS year, CAST(month(observation_date) AS INTEGER) AS month,
         CAST(round(avg_temperature * 10000) AS BIGINT) AS t, CAST(round(total_precipitation * 10000) AS BIGINT) AS p
  FROM gold), s AS (
  SELECT location, year, month, CAST(sum(t) AS BIGINT) AS ts, count(t) AS tn,
         min(min_temperature) AS monthly_min_temperature, max(max_temperature) AS monthly_max_temperature,
         CAST(sum(p) AS BIGINT) AS ps, count(*) AS days,
         count(*) FILTER (WHERE is_hot_day) AS hot_days, count(*) FILTER (WHERE is_rainy_day) AS rainy_days
  FROM k GROUP BY location, year, month)
SELECT location, year, month,
       sign(ts) * ((2 * abs(ts) + 1000 * tn) // (2000 * tn)) / 10.0 AS monthly_avg_temperature,
       monthly_min_temperature, monthly_max_temperature,
       sign(ps) * ((2 * abs(ps) + 100) // 200) / 100.0 AS monthly_total_precipitation,
       days, hot_days, rainy_days
FROM s
"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH weekly AS ({GOLD_WEEKLY_SQL}), l AS (
  SELECT location, year, week_start_date, weekly_avg_temperature,
         lag(weekly_avg_temperature) OVER (PARTITION BY location ORDER BY week_start_date, year) AS prev_weekly_avg
  FROM weekly)
SELECT *, CAST(round(CAST(weekly_avg_temperature AS DECIMAL(18,4)) - CAST(prev_weekly_avg AS DECIMAL(18,4)), 1)
          AS DOUBLE) AS change_from_prev_week
FROM l
"""

DAILY_STORE_VS_GOLD_SQL = f"""
WITH gold AS ({GOLD_DAILY_SQL})
SELECT g.location, g.observation_date, g.max_temperature AS gold_max, s.max_temperature_fahrenheit AS store_max,
       CAST(round(CAST(g.max_temperature AS DECIMAL(18,4)) - CAST(s.max_temperature_fahrenheit AS DECIMAL(18,4)), 1)
         AS DOUBLE) AS max_diff,
       g.min_temperature AS gold_min, s.min_temperature_fahrenheit AS store_min,
       CAST(round(CAST(g.min_temperature AS DECIMAL(18,4)) - CAST(s.min_temperature_fahrenheit AS DECIMAL(18,4)), 1)
         AS DOUBLE) AS min_diff
FROM gold g JOIN daily_store s
  ON g.location = s.location AND CAST(g.observation_date AS TIMESTAMP) = s.forecast_date
"""

LATEST_OBSERVATIONS_SQL = """
SELECT location, observation_timestamp, temperature_fahrenheit, humidity_percent, precipitation_inches,
       is_valid_temperature
FROM hourly_store
ORDER BY observation_timestamp DESC, location ASC NULLS FIRST, ingestion_timestamp DESC,
         temperature_fahrenheit ASC NULLS FIRST, humidity_percent ASC NULLS FIRST, precipitation_inches ASC NULLS FIRST,
         is_valid_temperature ASC NULLS FIRST
LIMIT 5
"""

FORECAST_LISTING_SQL = """
SELECT location, forecast_date, max_temperature_fahrenheit, min_temperature_fahrenheit, total_precipitation_inches
FROM daily_store
ORDER BY forecast_date ASC, location ASC NULLS FIRST, max_temperature_fahrenheit ASC NULLS FIRST,
         min_temperature_fahrenheit ASC NULLS FIRST, total_precipitation_inches ASC NULLS FIRST
"""
