"""How good the forecasts were: errors by lead day, bias correction and rain calibration.

The tables hold no measurements, so the last revision issued before an hour stands for what happened in it.
Every window here covers the revisions of one location and hour.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.functions.clocks import epoch_micros_of_wall_clock
from revcast.functions.rounding import UNIT, rounded_difference, rounded_mean, scaled
from revcast.functions.rules import WEATHER_RANGES, in_range
from revcast.functions.series import text_date
from revcast.operators.merge import latest_per_key
from revcast.plans import inputs
from revcast.plans.operations import with_utc_instant
from revcast.plans.revisions import AS_OF, hourly_as_of
from revcast.plans.silver import FLATTEN_HOURLY_SQL, hour_keys, hours_by_day


def lead_day() -> Column:
    """Days from the date of the fetch to the date of the forecast hour."""
    return F.datediff(F.to_date("observation_timestamp"), text_date("ingestion_timestamp"))


def hours_with_instants(bronze: DataFrame) -> DataFrame:
    """Hourly rows of named locations with ``hour_at`` and ``fetched_at`` in microseconds since 1970, null if unreadable."""
    flat = hours_by_day(bronze.withColumn("timezone", F.col("raw_data.timezone")), carry=("timezone",))
    return with_utc_instant(flat.where(F.col("location").isNotNull())).withColumns({
        "hour_at": F.unix_micros("observation_utc"),
        "fetched_at": epoch_micros_of_wall_clock(F.col("ingestion_timestamp").try_cast("timestamp_ntz")),
    })


def with_last_revision(hours: DataFrame, value: str) -> DataFrame:
    """Forecasts issued before their hour, each with ``last``: ``value`` in the hour's last such revision.

    Copies of a document count once.  The last revision itself is not returned.
    """
    copies_last = [F.col(c).desc() for c in ("load_timestamp", "source_file", "hour_index")]
    issued = latest_per_key(hours.where("fetched_at < hour_at"), (*hour_keys(hours), "fetched_at"), copies_last)
    last = F.max(F.struct("fetched_at", value)).over(Window.partitionBy(*hour_keys(hours)))
    return issued.withColumn("_last", last).where(F.col("fetched_at") < F.col("_last.fetched_at")).withColumn(
        "last", F.col(f"_last.{value}")).drop("_last")


def skill_by_lead(hours: DataFrame) -> DataFrame:
    """Per location and lead day: pairs with the last revision and the mean, mean absolute and root mean square error."""
    pairs = with_last_revision(hours.where("is_valid_temperature"), "temperature_fahrenheit")
    error = scaled("temperature_fahrenheit") - scaled("last")
    return pairs.select("location", lead_day().alias("lead_day"), error.alias("_error")).groupBy("location", "lead_day").agg(
        F.count(F.lit(1)).alias("pairs"),
        rounded_mean(F.sum("_error"), F.count(F.lit(1)), 2).alias("mean_error"),
        (F.avg(F.abs("_error")) / UNIT).alias("mean_abs_error"),
        F.sqrt(F.avg(F.pow(F.col("_error") / UNIT, F.lit(2)))).alias("rms_error"),
    )


def correct_bias(hours: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The forecast known at ``as_of`` for later hours, less the mean error so far of its location and lead day.

    Errors come only from documents fetched and hours passed by then; without any the forecast stays as it is.
    """
    now = F.unix_micros(F.lit(as_of))
    past = skill_by_lead(hours.where((F.col("fetched_at") <= now) & (F.col("hour_at") <= now)))
    known = hourly_as_of(hours, as_of, carry=("hour_at",)).where(
        (F.col("hour_at") > now) & in_range(*WEATHER_RANGES["is_valid_temperature"]))
    bias = past.select("location", "lead_day", F.col("mean_error").alias("bias"))
    return known.withColumn("lead_day", lead_day()).join(bias, ["location", "lead_day"], "left").select(
        "location", "observation_timestamp", "lead_day", "temperature_fahrenheit", "bias",
        rounded_difference("temperature_fahrenheit", F.coalesce("bias", F.lit(0.0)), 1).alias("corrected_temperature"),
    )


def calibrate_rain(hours: DataFrame) -> DataFrame:
    """Per lead day and band of ten percent: how often it rained when the forecast gave such a probability."""
    forecasts = with_last_revision(hours.where(F.col("precipitation_inches").isNotNull()), "precipitation_inches")
    chance = F.col("precipitation_probability_percent")
    return forecasts.where(chance.between(0, 100)).groupBy(
        lead_day().alias("lead_day"), (F.floor(chance / 10) * 10).cast("int").alias("probability_band")
    ).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if(F.col("last") > 0).alias("rainy"),
        F.avg(chance).alias("mean_probability"),
        F.avg((F.col("last") > 0).cast("int")).alias("rainy_share"),
    )


# Jobs over a tables folder -------------------------------------------------


def forecast_skill_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature errors per location and lead day."""
    return skill_by_lead(hours_with_instants(inputs.bronze(spark, tables_dir)))


def bias_corrected_forecast(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The forecast known at ``as_of``, corrected by past errors."""
    return correct_bias(hours_with_instants(inputs.bronze(spark, tables_dir)), as_of)


def rain_probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast rain probabilities against how often it rained."""
    return calibrate_rain(hours_with_instants(inputs.bronze(spark, tables_dir)))


# Reference SQL (DuckDB): every hourly row of a named location with the instants of its hour and fetch.
# DuckDB resolves a repeated wall time to the later instant; the CASE picks the earlier one.
_HOURS_SQL = f"""
SELECT f.*, TRY_CAST(f.ingestion_timestamp AS TIMESTAMP) AS fetched_at,
       date_diff('day', CAST(left(f.ingestion_timestamp, 10) AS DATE), CAST(observation_timestamp AS DATE)) AS lead_day,
       timezone('UTC', CASE WHEN timezone(z.tz, timezone(z.tz, observation_timestamp) - INTERVAL 1 HOUR) = observation_timestamp
                            THEN timezone(z.tz, observation_timestamp) - INTERVAL 1 HOUR
                            ELSE timezone(z.tz, observation_timestamp) END) AS hour_at
FROM ({FLATTEN_HOURLY_SQL}) f
JOIN (SELECT DISTINCT source_file, raw_data.timezone AS tz FROM raw_forecasts) z USING (source_file)
WHERE location IS NOT NULL
"""


def _pairs_sql(condition: str) -> str:
    return f"""
SELECT i.*, l.temperature_fahrenheit AS last_temperature, l.precipitation_inches AS last_rain
FROM issued i JOIN (SELECT * FROM issued QUALIFY row_number() OVER (
    PARTITION BY location, observation_timestamp ORDER BY fetched_at DESC) = 1) l
  ON i.location = l.location AND i.observation_timestamp = l.observation_timestamp AND i.fetched_at < l.fetched_at
""".replace("issued", f"""(SELECT * FROM hours WHERE fetched_at < hour_at AND {condition}
    QUALIFY row_number() OVER (PARTITION BY location, observation_timestamp, fetched_at
                               ORDER BY load_timestamp DESC, source_file DESC, hour_index DESC) = 1)""")


def _skill_sql(condition: str) -> str:
    return f"""
SELECT location, CAST(lead_day AS INTEGER) AS lead_day, count(*) AS pairs,
       sign(sum(e)) * ((2 * abs(CAST(sum(e) * 10000 AS BIGINT)) + 100 * count(*)) // (200 * count(*))) / 100.0 AS mean_error,
       avg(abs(CAST(e AS DOUBLE))) AS mean_abs_error, sqrt(avg(CAST(e AS DOUBLE) * CAST(e AS DOUBLE))) AS rms_error
FROM (SELECT *, CAST(temperature_fahrenheit AS DECIMAL(18, 4)) - CAST(last_temperature AS DECIMAL(18, 4)) AS e
      FROM ({_pairs_sql('is_valid_temperature AND ' + condition)}))
GROUP BY location, lead_day
"""


FORECAST_SKILL_BY_LEAD_SQL = f"WITH hours AS ({_HOURS_SQL}) {_skill_sql('true')}"

_NOW = f"TIMESTAMP '{AS_OF:%Y-%m-%d %H:%M:%S}'"
BIAS_CORRECTED_FORECAST_SQL = f"""
WITH hours AS ({_HOURS_SQL}), past AS ({_skill_sql(f'fetched_at <= {_NOW} AND hour_at <= {_NOW}')}),
known AS (SELECT * FROM hours WHERE fetched_at <= {_NOW} QUALIFY row_number() OVER (
    PARTITION BY location, observation_timestamp
    ORDER BY fetched_at DESC, load_timestamp DESC, source_file DESC, hour_index DESC) = 1)
SELECT k.location, observation_timestamp, CAST(k.lead_day AS INTEGER) AS lead_day, temperature_fahrenheit, mean_error AS bias,
       CAST(round(CAST(temperature_fahrenheit AS DECIMAL(18, 4)) - coalesce(CAST(mean_error AS DECIMAL(18, 4)), 0), 1)
            AS DOUBLE) AS corrected_temperature
FROM known k LEFT JOIN past p ON k.location = p.location AND k.lead_day = p.lead_day
WHERE hour_at > {_NOW} AND temperature_fahrenheit BETWEEN -50 AND 130
"""

RAIN_PROBABILITY_CALIBRATION_SQL = f"""
WITH hours AS ({_HOURS_SQL})
SELECT CAST(lead_day AS INTEGER) AS lead_day, CAST(precipitation_probability_percent // 10 * 10 AS INTEGER) AS probability_band,
       count(*) AS forecasts, count(*) FILTER (last_rain > 0) AS rainy,
       avg(precipitation_probability_percent) AS mean_probability,
       count(*) FILTER (last_rain > 0) / count(*) AS rainy_share
FROM ({_pairs_sql('precipitation_inches IS NOT NULL')}) WHERE precipitation_probability_percent BETWEEN 0 AND 100
GROUP BY ALL
"""
