"""Report operators over the gold and silver tables.

Orderings always end on the full key (location, then date), so results are
deterministic when measures tie.  Top-k reports plan as a single
``TakeOrderedAndProject`` (each task keeps its own k best), and per-group
top-k as a window group limit, so neither sorts a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.rounding import rounded_difference
from revcast.operators.projection import project_fields


def load_manifest(bronze: DataFrame, n: int = 5) -> DataFrame:
    """A small sample of bronze rows (location, fetch time, load time, file) to confirm a load."""
    fields = {"location": "metadata.location", "ingestion_timestamp": "metadata.ingestion_timestamp",
              "load_timestamp": "load_timestamp", "source_file": "source_file"}
    return project_fields(bronze, fields).limit(n)


def latest_observations(hourly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recent hours of the silver hourly table."""
    # The trailing measure columns only make ties between repeated keys deterministic.
    return hourly.orderBy(
        F.col("observation_timestamp").desc(), F.col("location").asc_nulls_first(), F.col("ingestion_timestamp").desc(),
        *[F.col(c).asc_nulls_first() for c in ("temperature_fahrenheit", "humidity_percent", "precipitation_inches",
                                               "is_valid_temperature")],
    ).select(
        "location", "observation_timestamp", "temperature_fahrenheit", "humidity_percent", "precipitation_inches",
        "is_valid_temperature",
    ).limit(k)


def forecast_listing(daily: DataFrame) -> DataFrame:
    """Stored daily forecasts by date: maximum, minimum and precipitation."""
    return daily.select(
        "location", "forecast_date", "max_temperature_fahrenheit", "min_temperature_fahrenheit",
        "total_precipitation_inches",
    ).orderBy(
        F.col("forecast_date").asc(), F.col("location").asc_nulls_first(),
        # The measures only make ties between repeated keys deterministic.
        *[F.col(c).asc_nulls_first() for c in ("max_temperature_fahrenheit", "min_temperature_fahrenheit",
                                               "total_precipitation_inches")],
    )


def hottest_days(gold: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hottest days across all locations by daily maximum."""
    return gold.orderBy(
        F.col("max_temperature").desc(), F.col("location").asc_nulls_first(), F.col("observation_date").asc()
    ).select(
        "location", "observation_date", "avg_temperature", "max_temperature", "temperature_category", "is_hot_day"
    ).limit(k)


def _swings(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("temp_change_from_prev_day").isNotNull()).orderBy(
        F.abs("temp_change_from_prev_day").desc(), F.col("location").asc_nulls_first(), F.col("observation_date").asc()
    )


def largest_swings(gold: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest day-over-day changes of the daily average."""
    return _swings(gold).select(
        "location", "observation_date", "day_number", "avg_temperature", "temp_change_from_prev_day"
    ).limit(k)


def all_swings(gold: DataFrame) -> DataFrame:
    """Every day with a known change, largest first, with the day's temperature range."""
    return _swings(gold).select("location", "observation_date", "temperature_range", "temp_change_from_prev_day")


def rainy_days(gold: DataFrame) -> DataFrame:
    """Rainy days, wettest first, with average temperature and humidity."""
    return gold.where(F.col("is_rainy_day")).orderBy(
        F.col("total_precipitation").desc(), F.col("location").asc_nulls_first(), F.col("observation_date").asc()
    ).select("location", "observation_date", "total_precipitation", "avg_temperature", "avg_humidity")


def weekly_report(weekly: DataFrame) -> DataFrame:
    """All weekly summaries in week order."""
    return weekly.orderBy(
        F.col("week_start_date").asc(), F.col("location").asc_nulls_first(), F.col("year").asc()
    ).select(
        "location", "year", "week_start_date", "weekly_avg_temperature", "weekly_min_temperature",
        "weekly_max_temperature", "weekly_total_precipitation",
    )


def hottest_days_per_location(gold: DataFrame, k: int = 3) -> DataFrame:
    """Each location's ``k`` hottest days by daily maximum (rank is the position)."""
    w = Window.partitionBy("location").orderBy(F.col("max_temperature").desc(), F.col("observation_date").asc())
    return gold.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "location", "rank", "observation_date", "max_temperature", "avg_temperature", "temperature_category"
    )


def hottest_location_per_day(gold: DataFrame) -> DataFrame:
    """Per date, every location whose daily average equals that date's greatest.

    The per-date maximum is a partial aggregation, joined back on (date,
    maximum); no window holds all of a date's locations in one task.
    """
    named = gold.where(F.col("location").isNotNull())
    per_day = named.groupBy("observation_date").agg(
        F.max("avg_temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("locations_reporting")
    )
    return named.join(per_day, on=["observation_date", "avg_temperature"]).select(
        "observation_date", "location", "avg_temperature", "locations_reporting"
    )


def daily_trend_neighbors(gold: DataFrame) -> DataFrame:
    """Previous and next day's average, the change from the previous day and the day number."""
    w = Window.partitionBy("location").orderBy("observation_date")
    return gold.select(
        "location",
        "observation_date",
        F.row_number().over(w).alias("day_number"),
        "avg_temperature",
        F.lag("avg_temperature", 1).over(w).alias("prev_day_avg_temp"),
        F.lead("avg_temperature", 1).over(w).alias("next_day_avg_temp"),
    ).withColumn("temp_change_from_prev_day", rounded_difference("avg_temperature", "prev_day_avg_temp", 1))


def hot_day_streaks(gold: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days that were hot days, per location.

    Consecutive dates minus their rank within the hot days give one constant
    per run (gaps and islands), so a run is one group.
    """
    hot = gold.where(F.col("location").isNotNull() & F.col("is_hot_day"))
    w = Window.partitionBy("location").orderBy("observation_date")
    runs = hot.withColumn("_run", F.date_sub("observation_date", F.row_number().over(w)))
    return runs.groupBy("location", "_run").agg(
        F.min("observation_date").alias("streak_start"),
        F.max("observation_date").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("_run")


def weather_alerts(gold: DataFrame) -> DataFrame:
    """Heat and rain alerts per location and day from the gold flags."""
    return gold.where(F.col("is_hot_day") | F.col("is_rainy_day")).select(
        "location",
        "observation_date",
        F.when(F.col("is_hot_day") & F.col("is_rainy_day"), "heat_and_rain")
        .when(F.col("is_hot_day"), "heat")
        .otherwise("rain")
        .alias("alert_type"),
        "max_temperature",
        "total_precipitation",
    )


def temperature_category_days(gold: DataFrame) -> DataFrame:
    """Days per location and temperature category, with the share of the location's days."""
    counts = gold.groupBy("location", "temperature_category").agg(F.count(F.lit(1)).alias("days"))
    w = Window.partitionBy("location")
    return counts.withColumn("share", F.col("days") / F.sum("days").over(w))


def week_over_week_change(weekly: DataFrame) -> DataFrame:
    """Each weekly row with the previous week row's average and the rounded change."""
    w = Window.partitionBy("location").orderBy("week_start_date", "year")
    return weekly.select(
        "location",
        "year",
        "week_start_date",
        "weekly_avg_temperature",
        F.lag("weekly_avg_temperature", 1).over(w).alias("prev_weekly_avg"),
    ).withColumn("change_from_prev_week", rounded_difference("weekly_avg_temperature", "prev_weekly_avg", 1))


def daily_store_vs_gold(gold: DataFrame, daily: DataFrame) -> DataFrame:
    """Gold daily extremes beside the stored daily forecast extremes of the same location and date."""
    g = gold.select(
        "location",
        "observation_date",
        F.col("observation_date").cast("timestamp_ntz").alias("_midnight"),
        F.col("max_temperature").alias("gold_max"),
        F.col("min_temperature").alias("gold_min"),
    )
    s = daily.select(
        F.col("location").alias("_s_location"),
        F.col("forecast_date").alias("_s_date"),
        F.col("max_temperature_fahrenheit").alias("store_max"),
        F.col("min_temperature_fahrenheit").alias("store_min"),
    )
    pairs = g.join(s, (g["location"] == s["_s_location"]) & (g["_midnight"] == s["_s_date"]))
    return pairs.select(
        "location",
        "observation_date",
        "gold_max",
        "store_max",
        rounded_difference("gold_max", "store_max", 1).alias("max_diff"),
        "gold_min",
        "store_min",
        rounded_difference("gold_min", "store_min", 1).alias("min_diff"),
    )


