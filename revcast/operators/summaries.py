"""Daily, weekly and monthly summaries and the day-over-day trend columns.

All means and sums are exact on the decimal values and rounded once, halves
away from zero (see ``revcast.functions.rounding``).  Aggregations are
partial before the shuffle, so a hot location costs one partial row per map
task and group, not one row per reading.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions import rules
from revcast.functions.rounding import round_half_up, rounded_difference, rounded_mean, rounded_sum, scaled
from revcast.operators.projection import stamp

GOLD_DAILY_COLUMNS = [
    "location", "observation_date", "day_number", "avg_temperature", "min_temperature", "max_temperature",
    "temperature_range", "temperature_category", "temp_change_from_prev_day", "avg_humidity",
    "min_humidity", "max_humidity", "total_precipitation", "is_hot_day", "is_rainy_day",
    "num_observations", "gold_processing_timestamp",
]

GOLD_WEEKLY_COLUMNS = [
    "location", "year", "week_of_year", "week_start_date", "weekly_avg_temperature",
    "weekly_min_temperature", "weekly_max_temperature", "weekly_avg_humidity",
    "weekly_total_precipitation", "num_days_in_week",
]


def daily_summary(hourly: DataFrame, keys: tuple[str, ...] = ("location",)) -> DataFrame:
    """Per location (or other ``keys``) and calendar date of ``observation_timestamp``: rounded statistics.

    Rows are counted each time they occur; the caller filters validity first.
    """
    temp = scaled("temperature_fahrenheit")
    hum = scaled("humidity_percent")
    rain = scaled("precipitation_inches")
    agg = (
        hourly.withColumn("observation_date", F.to_date("observation_timestamp"))
        .groupBy(*keys, "observation_date")
        .agg(
            F.sum(temp).alias("_t_sum"),
            F.count(temp).alias("_t_n"),
            F.min("temperature_fahrenheit").alias("_t_min"),
            F.max("temperature_fahrenheit").alias("_t_max"),
            F.sum(hum).alias("_h_sum"),
            F.count(hum).alias("_h_n"),
            F.min("humidity_percent").alias("min_humidity"),
            F.max("humidity_percent").alias("max_humidity"),
            F.sum(rain).alias("_p_sum"),
            F.count(F.lit(1)).alias("num_observations"),
        )
    )
    return agg.select(
        *keys,
        "observation_date",
        rounded_mean(F.col("_t_sum"), F.col("_t_n"), 1).alias("avg_temperature"),
        round_half_up("_t_min", 1).alias("min_temperature"),
        round_half_up("_t_max", 1).alias("max_temperature"),
        rounded_mean(F.col("_h_sum"), F.col("_h_n"), 1).alias("avg_humidity"),
        "min_humidity",
        "max_humidity",
        rounded_sum(F.col("_p_sum"), 2).alias("total_precipitation"),
        "num_observations",
    )


def day_window(keys: tuple[str, ...] = ("location",), order: str = "observation_date") -> Window:
    """One window spec for every trend column, so Spark sorts each location once."""
    return Window.partitionBy(*keys).orderBy(order)


def previous_value(col: str, w: Window) -> Column:
    """The previous row's value in the window's order; null on the first row."""
    return F.lag(col, 1).over(w)


def next_value(col: str, w: Window) -> Column:
    """The next row's value in the window's order; null on the last row."""
    return F.lead(col, 1).over(w)


def period_change(col: str, w: Window, digits: int = 1) -> Column:
    """round(value - previous value, digits), exact in decimal; null on the first row."""
    return rounded_difference(F.col(col), previous_value(col, w), digits)


def sequence_number(w: Window) -> Column:
    """1, 2, ... over the window's order."""
    return F.row_number().over(w)


def with_trends(daily: DataFrame, keys: tuple[str, ...] = ("location",), order: str = "observation_date") -> DataFrame:
    """Add day_number, previous and next average and the rounded change.

    Neighbours are rows, not calendar days: a date gap is skipped over.  The
    window is partitioned by location, and a location holds one row per day,
    so no partition grows with the number of readings.
    """
    w = day_window(keys, order)
    return daily.withColumns({
        "prev_day_avg_temp": previous_value("avg_temperature", w),
        "next_day_avg_temp": next_value("avg_temperature", w),
        "temp_change_from_prev_day": period_change("avg_temperature", w),
        "day_number": sequence_number(w),
    })


def with_business_flags(daily: DataFrame) -> DataFrame:
    """Hot and rainy flags, the temperature range and the temperature category."""
    flagged = rules.flag_thresholds(daily, {
        "is_hot_day": F.col("max_temperature") >= rules.HOT_DAY_MIN_MAX_TEMPERATURE,
        "is_rainy_day": F.col("total_precipitation") > rules.RAINY_DAY_MIN_PRECIPITATION,
    })
    return flagged.withColumns({
        "temperature_range": rounded_difference("max_temperature", "min_temperature", 1),
        "temperature_category": rules.categorize("avg_temperature"),
    })


def gold_daily(hourly: DataFrame, at: _dt.datetime) -> DataFrame:
    """The 17-column gold daily table from silver hourly rows.

    Only rows with a valid temperature count; the humidity flag is ignored,
    so an invalid humidity is still averaged and rain in an invalid
    temperature hour is lost.
    """
    return gold_from_daily(valid_days(hourly), at)


def valid_days(hourly: DataFrame) -> DataFrame:
    """The daily statistics of hours with a valid temperature, on which the gold daily table is built."""
    return daily_summary(rules.keep_valid(hourly, ("is_valid_temperature",)))


def gold_from_daily(daily: DataFrame, at: _dt.datetime) -> DataFrame:
    """The gold daily table from daily statistics, which may come from hours or from stored gold rows."""
    out = stamp(with_business_flags(with_trends(daily)), "gold_processing_timestamp", at)
    return out.select(*GOLD_DAILY_COLUMNS)


def calendar_keys(daily: DataFrame, date: str = "observation_date") -> DataFrame:
    """Calendar year, ISO week number and the Monday of the week at midnight."""
    return daily.withColumns(
        {
            "year": F.year(date),
            "week_of_year": F.weekofyear(date),
            "week_start_date": F.trunc(date, "week").cast("timestamp_ntz"),
        }
    )


def weekly_rollup(daily: DataFrame) -> DataFrame:
    """Per location, calendar year, ISO week and Monday, from rounded daily rows.

    A week that spans New Year gives two rows (one per calendar year).  Daily
    means are averaged unweighted; hourly rows are never used.
    """
    agg = (
        calendar_keys(daily)
        .groupBy("location", "year", "week_of_year", "week_start_date")
        .agg(
            F.sum(scaled("avg_temperature")).alias("_t_sum"),
            F.count(scaled("avg_temperature")).alias("_t_n"),
            F.min("min_temperature").alias("weekly_min_temperature"),
            F.max("max_temperature").alias("weekly_max_temperature"),
            F.sum(scaled("avg_humidity")).alias("_h_sum"),
            F.count(scaled("avg_humidity")).alias("_h_n"),
            F.sum(scaled("total_precipitation")).alias("_p_sum"),
            F.count("observation_date").alias("num_days_in_week"),
        )
    )
    return agg.select(
        "location",
        F.col("year").cast("int").alias("year"),
        F.col("week_of_year").cast("int").alias("week_of_year"),
        "week_start_date",
        rounded_mean(F.col("_t_sum"), F.col("_t_n"), 1).alias("weekly_avg_temperature"),
        round_half_up("weekly_min_temperature", 1).alias("weekly_min_temperature"),
        round_half_up("weekly_max_temperature", 1).alias("weekly_max_temperature"),
        rounded_mean(F.col("_h_sum"), F.col("_h_n"), 1).alias("weekly_avg_humidity"),
        rounded_sum(F.col("_p_sum"), 2).alias("weekly_total_precipitation"),
        "num_days_in_week",
    )


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """Per location and calendar month, from rounded daily rows, with hot and rainy day counts."""
    agg = (
        daily.withColumns({"year": F.year("observation_date"), "month": F.month("observation_date")})
        .groupBy("location", "year", "month")
        .agg(
            F.sum(scaled("avg_temperature")).alias("_t_sum"),
            F.count(scaled("avg_temperature")).alias("_t_n"),
            F.min("min_temperature").alias("monthly_min_temperature"),
            F.max("max_temperature").alias("monthly_max_temperature"),
            F.sum(scaled("total_precipitation")).alias("_p_sum"),
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("is_hot_day")).alias("hot_days"),
            F.count_if(F.col("is_rainy_day")).alias("rainy_days"),
        )
    )
    return agg.select(
        "location",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        rounded_mean(F.col("_t_sum"), F.col("_t_n"), 1).alias("monthly_avg_temperature"),
        "monthly_min_temperature",
        "monthly_max_temperature",
        rounded_sum(F.col("_p_sum"), 2).alias("monthly_total_precipitation"),
        "days",
        "hot_days",
        "rainy_days",
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
