"""Distributions of the stored hourly readings: weather codes and temperature percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.plans import inputs

PERCENTILES = (0.1, 0.5, 0.9)
# Rank error of the quantile sketch is at most n / ACCURACY positions.
ACCURACY = 10_000


def code_histogram(hourly: DataFrame) -> DataFrame:
    """Hours per location and weather code (null one value), with the share of the location's hours."""
    counts = hourly.groupBy("location", "weather_code").agg(F.count(F.lit(1)).alias("hours"))
    return counts.withColumn("share", F.col("hours") / F.sum("hours").over(Window.partitionBy("location")))


def temperature_quantiles(hourly: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of valid temperatures per location.

    The quantile sketch is built per task and merged, so a location holding
    a large share of all rows is never gathered into one task; each result is
    a stored temperature whose rank is within n / ``accuracy`` of the exact one.
    """
    q = F.percentile_approx("temperature_fahrenheit", list(PERCENTILES), accuracy)
    stats = hourly.where(F.col("is_valid_temperature")).groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return stats.select(
        "location", "rows", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def weather_code_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather code frequencies per location in the stored hourly table."""
    return code_histogram(inputs.hourly_store(spark, tables_dir))


def temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature percentiles per location in the stored hourly table."""
    return temperature_quantiles(inputs.hourly_store(spark, tables_dir))


# Reference SQL (DuckDB) for the histogram.
WEATHER_CODE_HISTOGRAM_SQL = """
WITH c AS (SELECT location, weather_code, count(*) AS hours FROM hourly_store GROUP BY ALL)
SELECT location, weather_code, hours, hours / CAST(sum(hours) OVER (PARTITION BY location) AS DOUBLE) AS share FROM c
"""
