"""Schemas of the landing envelope and the layer tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType,
    TimestampNTZType, TimestampType,
)


def _f(name, dtype):
    return StructField(name, dtype, True)


METADATA = StructType([
    _f("ingestion_timestamp", StringType()), _f("source_api", StringType()), _f("location", StringType()),
    _f("latitude", DoubleType()), _f("longitude", DoubleType()), _f("ingestion_version", StringType()),
])

CURRENT = StructType([
    _f("time", StringType()), _f("interval", LongType()), _f("temperature_2m", DoubleType()),
    _f("relative_humidity_2m", LongType()), _f("apparent_temperature", DoubleType()),
    _f("precipitation", DoubleType()), _f("weather_code", LongType()), _f("wind_speed_10m", DoubleType()),
])

HOURLY = StructType([
    _f("time", ArrayType(StringType())), _f("temperature_2m", ArrayType(DoubleType())),
    _f("relative_humidity_2m", ArrayType(LongType())), _f("precipitation_probability", ArrayType(LongType())),
    _f("precipitation", ArrayType(DoubleType())), _f("weather_code", ArrayType(LongType())),
])

DAILY = StructType([
    _f("time", ArrayType(StringType())), _f("temperature_2m_max", ArrayType(DoubleType())),
    _f("temperature_2m_min", ArrayType(DoubleType())), _f("precipitation_sum", ArrayType(DoubleType())),
    _f("weather_code", ArrayType(LongType())),
])

RESPONSE = StructType([
    _f("latitude", DoubleType()), _f("longitude", DoubleType()), _f("generationtime_ms", DoubleType()),
    _f("utc_offset_seconds", LongType()), _f("timezone", StringType()), _f("timezone_abbreviation", StringType()),
    _f("elevation", DoubleType()), _f("current", CURRENT), _f("hourly", HOURLY), _f("daily", DAILY),
])

# One landed JSON document: {"metadata": ..., "raw_data": <the untouched response>}.
ENVELOPE = StructType([_f("metadata", METADATA), _f("raw_data", RESPONSE)])

BRONZE = StructType([
    _f("source_file", StringType()), _f("load_timestamp", TimestampType()), _f("bronze_version", StringType()),
    _f("metadata", METADATA), _f("raw_data", RESPONSE),
])

#: The day folder a document was landed in, as YYYYMMDD; bronze is partitioned by it.
LANDING_DAY = "landing_day"

SILVER_HOURLY = StructType([
    _f("location", StringType()), _f("observation_timestamp", TimestampNTZType()),
    _f("temperature_fahrenheit", DoubleType()), _f("humidity_percent", LongType()),
    _f("precipitation_inches", DoubleType()), _f("precipitation_probability_percent", LongType()),
    _f("weather_code", LongType()), _f("is_valid_temperature", BooleanType()),
    _f("is_valid_humidity", BooleanType()), _f("ingestion_timestamp", StringType()),
    _f("load_timestamp", TimestampType()), _f("silver_processing_timestamp", TimestampType()),
])

SILVER_DAILY = StructType([
    _f("location", StringType()), _f("load_timestamp", TimestampType()), _f("forecast_date", TimestampNTZType()),
    _f("max_temperature_fahrenheit", DoubleType()), _f("min_temperature_fahrenheit", DoubleType()),
    _f("total_precipitation_inches", DoubleType()), _f("weather_code", LongType()),
    _f("silver_processing_timestamp", TimestampType()),
])

SILVER_HOURLY_COLUMNS = [f.name for f in SILVER_HOURLY.fields]
SILVER_DAILY_COLUMNS = [f.name for f in SILVER_DAILY.fields]

AUDIT_LOG = StructType([
    _f("timestamp", StringType()), _f("location", StringType()), _f("success", BooleanType()),
    _f("file_path", StringType()), _f("error_message", StringType()),
])

HOURLY_FIELDS = ["time", "temperature_2m", "relative_humidity_2m", "precipitation_probability", "precipitation", "weather_code"]
DAILY_FIELDS = ["time", "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "weather_code"]

