"""Operational jobs: load runs, late arrivals, fetch gaps, registry and log reconciliation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.clocks import utc_date, wall_clock_to_instant
from revcast.functions.rules import keep_valid
from revcast.functions.series import HOURLY_TIME_FORMAT, parse_wall_clock, text_date
from revcast.operators.merge import latest_per_key
from revcast.operators.summaries import daily_summary, row_count
from revcast.plans import inputs
from revcast.plans.silver import FLATTEN_HOURLY_SQL, HOURLY_KEYS, HOURLY_NEWEST_FIRST, descending, flatten_hourly_rows

STALE_AS_OF_DATE = _dt.date(2025, 3, 14)
STALE_AFTER_DAYS = 2
NEAR_SITE_DEGREES = 0.01

_LOCATION = "metadata.location"
_FETCHED = "metadata.ingestion_timestamp"


def load_batches(bronze: DataFrame) -> DataFrame:
    """Each load run: files loaded, locations covered and the range of fetch times."""
    return bronze.groupBy("load_timestamp").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct(_LOCATION).alias("locations"),
        F.min(_FETCHED).alias("first_fetch"),
        F.max(_FETCHED).alias("last_fetch"),
    )


def load_delays(bronze: DataFrame) -> DataFrame:
    """Documents per UTC load day and days between fetch and load."""
    load_date = utc_date("load_timestamp")
    return bronze.groupBy(
        load_date.alias("load_date"),
        F.datediff(load_date, text_date(_FETCHED)).alias("delay_days"),
    ).agg(F.count(F.lit(1)).alias("documents"))


def fetch_gaps(bronze: DataFrame) -> DataFrame:
    """Per named location, the days strictly between its first and last fetch with no document.

    A location's calendar is generated from its first and last day, so its
    size is bounded by the span in days, not by the number of documents.
    """
    days = (
        bronze.select(F.col(_LOCATION).alias("location"), text_date(_FETCHED).alias("fetch_date"))
        .where(F.col("location").isNotNull() & F.col("fetch_date").isNotNull())
        .distinct()
    )
    spans = days.groupBy("location").agg(F.min("fetch_date").alias("_lo"), F.max("fetch_date").alias("_hi"))
    calendar = spans.where(F.datediff("_hi", "_lo") > 1).select(
        "location",
        F.explode(F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("missing_date"),
    )
    return calendar.join(days.withColumnRenamed("fetch_date", "missing_date"), ["location", "missing_date"], "left_anti")


def active_locations_estimate(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct locations fetched per day (HyperLogLog++, relative error ``rsd``)."""
    return bronze.groupBy(text_date(_FETCHED).alias("fetch_date")).agg(
        F.approx_count_distinct(_LOCATION, rsd).alias("approx_locations")
    )


def ingest_health(log: DataFrame) -> DataFrame:
    """Per location and log day: attempts, successes, failures, unknown outcomes and the last error."""
    failed = F.col("success") == F.lit(False)
    return (
        log.distinct()
        .groupBy("location", text_date("timestamp").alias("log_date"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("success")).alias("successes"),
            F.count_if(failed).alias("failures"),
            F.count_if(F.col("success").isNull()).alias("unknown"),
            F.max(F.when(failed, F.struct("timestamp", "error_message"))).alias("_last"),
        )
        .withColumn("last_error", F.col("_last.error_message"))
        .drop("_last")
    )


def reconcile_log_with_bronze(log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Logged-but-not-loaded paths (with their line counts) and loaded-but-not-logged paths."""
    logged = (
        log.where(F.col("success") & F.col("file_path").isNotNull())
        .groupBy(F.col("file_path").alias("path"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    loaded = bronze.select(F.col("source_file").alias("path")).distinct()
    not_loaded = logged.join(loaded, "path", "left_anti").select(F.lit("logged_not_loaded").alias("kind"), "path", "lines")
    not_logged = loaded.join(logged.select("path"), "path", "left_anti").select(
        F.lit("loaded_not_logged").alias("kind"), "path", F.lit(0).cast("long").alias("lines")
    )
    return not_loaded.unionByName(not_logged)


def _last_fetch_per_location(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy(F.col(_LOCATION).alias("location")).agg(F.max(text_date(_FETCHED)).alias("last_fetch_date"))


def find_stale_sites(sites: DataFrame, bronze: DataFrame, as_of: _dt.date = STALE_AS_OF_DATE,
                     after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Active sites whose newest document is older than ``after_days`` before ``as_of``, or missing."""
    last = _last_fetch_per_location(bronze).where(F.col("location").isNotNull())
    active = sites.where(F.col("active")).select("site_id", "location")
    joined = active.join(last, "location", "left")
    cutoff = F.date_sub(F.lit(as_of), after_days)
    return joined.where(F.col("last_fetch_date").isNull() | (F.col("last_fetch_date") < cutoff)).select(
        "site_id", "location", "last_fetch_date", F.datediff(F.lit(as_of), "last_fetch_date").alias("days_stale")
    )


def reconcile_registry(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """Locations fetched but not registered (with document counts), and active sites never fetched."""
    fetched = bronze.where(F.col(_LOCATION).isNotNull()).groupBy(F.col(_LOCATION).alias("location")).agg(
        F.count(F.lit(1)).alias("documents")
    )
    registered = sites.select("location").distinct()
    unregistered = fetched.join(registered, "location", "left_anti").select(
        F.lit("unregistered").alias("kind"), "location", "documents"
    )
    never = (
        sites.where(F.col("active")).select("location").distinct()
        .join(fetched.select("location"), "location", "left_anti")
        .select(F.lit("never_fetched").alias("kind"), "location", F.lit(0).cast("long").alias("documents"))
    )
    return unregistered.unionByName(never)


def name_norm(c):
    """Trimmed (any surrounding white space) and lower-cased location text."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def find_name_variants(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """Location texts that differ from another text only in case or surrounding white space."""
    docs = bronze.where(F.col(_LOCATION).isNotNull()).groupBy(F.col(_LOCATION).alias("location")).agg(
        F.count(F.lit(1)).alias("documents"))
    regs = sites.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("sites"))
    texts = docs.join(regs, "location", "full_outer").select(
        name_norm(F.col("location")).alias("norm"),
        "location",
        F.coalesce("documents", F.lit(0)).alias("documents"),
        F.coalesce("sites", F.lit(0)).alias("sites"),
    )
    shared = texts.groupBy("norm").agg(F.count(F.lit(1)).alias("_texts")).where(F.col("_texts") > 1)
    return texts.join(shared.select("norm"), "norm", "left_semi")


def find_coordinate_mismatches(bronze: DataFrame, sites: DataFrame, tolerance: float = NEAR_SITE_DEGREES) -> DataFrame:
    """Documents whose coordinates are farther than ``tolerance`` degrees from every same-named site.

    Distance is the larger of the latitude and longitude differences.  The
    join is on the exact location text, so each document meets only the
    sites registered under its own name.
    """
    docs = bronze.select(
        "source_file",
        F.col(_LOCATION).alias("location"),
        F.col("metadata.latitude").alias("latitude"),
        F.col("metadata.longitude").alias("longitude"),
    ).distinct()
    s = sites.select(F.col("location").alias("_s_location"), "site_id",
                     F.col("latitude").alias("_s_lat"), F.col("longitude").alias("_s_lon"))
    pairs = docs.join(s, docs["location"] == s["_s_location"]).withColumn(
        "_d", F.greatest(F.abs(F.col("latitude") - F.col("_s_lat")), F.abs(F.col("longitude") - F.col("_s_lon")))
    )
    nearest = pairs.groupBy("source_file", "location", "latitude", "longitude").agg(
        F.min(F.struct(F.col("_d").alias("d"), F.col("site_id").alias("id"))).alias("_n")
    )
    return nearest.where(F.col("_n.d") > tolerance).select(
        "source_file", "location", "latitude", "longitude",
        F.col("_n.id").alias("nearest_site_id"), F.col("_n.d").alias("distance_deg"),
    )


def latest_current(bronze: DataFrame) -> DataFrame:
    """Per location, the current-conditions block of its newest document."""
    rows = bronze.where(F.col("raw_data.current").isNotNull()).select(
        F.col(_LOCATION).alias("location"), F.col(_FETCHED).alias("ingestion_timestamp"), "load_timestamp", "source_file",
        F.col("raw_data.current").alias("c"),
    )
    kept = latest_per_key(rows, ("location",), descending(("ingestion_timestamp", "load_timestamp", "source_file")))
    return kept.select(
        "location",
        parse_wall_clock("c.time", HOURLY_TIME_FORMAT).alias("current_time"),
        F.col("c.temperature_2m").alias("temperature_fahrenheit"),
        F.col("c.relative_humidity_2m").alias("humidity_percent"),
        F.col("c.apparent_temperature").alias("apparent_temperature"),
        F.col("c.precipitation").alias("precipitation_inches"),
        F.col("c.weather_code").alias("weather_code"),
        F.col("c.wind_speed_10m").alias("wind_speed_mph"),
        "ingestion_timestamp",
    )


def known_zones(spark: SparkSession) -> DataFrame:
    """Every zone name that the JVM knows, short ones like EST included, one row each (a fixed few hundred rows)."""
    zone, join = spark._jvm.java.time.ZoneId, spark._jvm.java.lang.String.join
    names = sorted({*join(",", zone.getAvailableZoneIds()).split(","), *join(",", zone.SHORT_IDS.keySet()).split(",")})
    return spark.createDataFrame([(z,) for z in names], "timezone string")


def with_utc_instant(rows: DataFrame) -> DataFrame:
    """Add ``observation_utc``, the instant of ``observation_timestamp`` in the row's ``timezone``.

    The zone list is a fixed few hundred names, so broadcasting it is safe;
    an unknown or null zone gives a null instant instead of failing the job.
    """
    zones = F.broadcast(known_zones(rows.sparkSession).withColumn("_known", F.lit(True)))
    instant = F.when(F.col("_known"), wall_clock_to_instant("observation_timestamp", "timezone"))
    return rows.join(zones, "timezone", "left").withColumn("observation_utc", instant).drop("_known")


def newest_hourly_in_utc(bronze: DataFrame) -> DataFrame:
    """Each newest hourly forecast placed on the UTC time line by its document's zone."""
    with_zone = bronze.withColumn("timezone", F.col("raw_data.timezone"))
    flat = flatten_hourly_rows(with_zone, carry=("timezone",))
    kept = latest_per_key(flat, HOURLY_KEYS, descending(HOURLY_NEWEST_FIRST))
    return with_utc_instant(kept).select("location", "observation_timestamp", "timezone", "observation_utc")


def nearest_site(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the ``site_id`` and ``site_location`` of the nearest site of the same name, whatever its case and outer spaces.

    Documents without a site of that name are left out; without coordinates the smallest ``site_id`` counts.  The sites
    of a name come as one array, so the join gives one row per document.
    """
    named = sites.groupBy(name_norm(F.col("location")).alias("_norm")).agg(
        F.collect_list(F.struct("site_id", "location", "latitude", "longitude")).alias("_sites"))
    off = [lambda s, c=c: F.abs(F.col(f"metadata.{c}") - s[c]) for c in ("latitude", "longitude")]
    known = F.col("metadata.latitude").isNotNull() & F.col("metadata.longitude").isNotNull()
    best = F.array_min(F.transform("_sites", lambda s: F.struct(
        F.when(known, F.greatest(off[0](s), off[1](s))), s["site_id"].alias("site_id"), s["location"].alias("location"))))
    joined = bronze.withColumn("_norm", name_norm(F.col(_LOCATION))).join(named, "_norm").withColumn("_best", best)
    return joined.withColumns({"site_id": F.col("_best.site_id"), "site_location": F.col("_best.location")}).drop(
        "_norm", "_sites", "_best")


def summarize_sites(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily temperature and rain of each registered site, from the newest valid forecast of each hour."""
    flat = flatten_hourly_rows(nearest_site(bronze, sites), carry=("site_id", "site_location"))
    newest = latest_per_key(flat, ("site_id", "observation_timestamp"), descending(HOURLY_NEWEST_FIRST))
    valid = keep_valid(newest).drop("location").withColumnRenamed("site_location", "location")
    return daily_summary(valid, ("site_id", "location")).select(
        "site_id", "location", "observation_date", "avg_temperature", "min_temperature", "max_temperature",
        "total_precipitation", "num_observations")


# Jobs over a tables folder -------------------------------------------------


def bronze_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the bronze table, repeated rows counted each time."""
    return row_count(inputs.bronze(spark, tables_dir))


def bronze_load_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bronze load run."""
    return load_batches(inputs.bronze(spark, tables_dir))


def load_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per load day and fetch-to-load delay."""
    return load_delays(inputs.bronze(spark, tables_dir))


def missing_fetch_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a fetched document between each location's first and last fetch."""
    return fetch_gaps(inputs.bronze(spark, tables_dir))


def approx_active_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct locations fetched per day."""
    return active_locations_estimate(inputs.bronze(spark, tables_dir))


def ingest_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest audit log summary per location and day."""
    return ingest_health(inputs.ingest_log(spark, tables_dir))


def log_vs_bronze_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log paths reconciled with bronze files."""
    return reconcile_log_with_bronze(inputs.ingest_log(spark, tables_dir), inputs.bronze(spark, tables_dir))


def stale_sites(spark: SparkSession, tables_dir: str, as_of: _dt.date = STALE_AS_OF_DATE) -> DataFrame:
    """Active sites without a recent document."""
    return find_stale_sites(inputs.sites(spark, tables_dir), inputs.bronze(spark, tables_dir), as_of)


def unregistered_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched locations reconciled with the site registry."""
    return reconcile_registry(inputs.bronze(spark, tables_dir), inputs.sites(spark, tables_dir))


def location_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location texts differing only in case or surrounding white space."""
    return find_name_variants(inputs.bronze(spark, tables_dir), inputs.sites(spark, tables_dir))


def coordinate_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents far from every registered site of their name."""
    return find_coordinate_mismatches(inputs.bronze(spark, tables_dir), inputs.sites(spark, tables_dir))


def site_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered sites compared by day."""
    return summarize_sites(inputs.bronze(spark, tables_dir), inputs.sites(spark, tables_dir))


def current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest current conditions per location."""
    return latest_current(inputs.bronze(spark, tables_dir))


def hourly_in_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest hourly forecasts with their UTC instants."""
    return newest_hourly_in_utc(inputs.bronze(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above.  Instants are turned into UTC
# dates with timezone('UTC', ...), so the result does not depend on the
# DuckDB session zone.
BRONZE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM raw_forecasts"

BRONZE_LOAD_BATCHES_SQL = """
SELECT load_timestamp, count(*) AS files, count(DISTINCT metadata.location) AS locations,
       min(metadata.ingestion_timestamp) AS first_fetch, max(metadata.ingestion_timestamp) AS last_fetch
FROM raw_forecasts GROUP BY load_timestamp
"""

LOAD_DELAY_PROFILE_SQL = """
SELECT CAST(timezone('UTC', load_timestamp) AS DATE) AS load_date,
       CAST(date_diff('day', TRY_CAST(left(metadata.ingestion_timestamp, 10) AS DATE),
                      CAST(timezone('UTC', load_timestamp) AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS documents
FROM raw_forecasts GROUP BY ALL
"""

MISSING_FETCH_DAYS_SQL = """
WITH d AS (SELECT DISTINCT metadata.location AS location,
                  TRY_CAST(left(metadata.ingestion_timestamp, 10) AS DATE) AS fd
           FROM raw_forecasts WHERE metadata.location IS NOT NULL),
s AS (SELECT location, min(fd) AS lo, max(fd) AS hi FROM d WHERE fd IS NOT NULL GROUP BY location),
c AS (SELECT location, CAST(unnest(generate_series(CAST(lo + 1 AS TIMESTAMP), CAST(hi - 1 AS TIMESTAMP),
                                                   INTERVAL 1 DAY)) AS DATE) AS missing_date
      FROM s WHERE date_diff('day', lo, hi) > 1)
SELECT location, missing_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.location = c.location AND d.fd = c.missing_date)
"""

INGEST_HEALTH_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM ingest_log)
SELECT location, TRY_CAST(left(timestamp, 10) AS DATE) AS log_date, count(*) AS attempts,
       count(*) FILTER (WHERE success) AS successes, count(*) FILTER (WHERE success = false) AS failures,
       count(*) FILTER (WHERE success IS NULL) AS unknown,
       arg_max(error_message, (timestamp, coalesce(error_message, ''))) FILTER (WHERE success = false) AS last_error
FROM l GROUP BY ALL
"""

LOG_VS_BRONZE_RECONCILE_SQL = """
WITH logged AS (SELECT file_path AS path, count(*) AS lines FROM ingest_log
                WHERE success AND file_path IS NOT NULL GROUP BY file_path),
loaded AS (SELECT DISTINCT source_file AS path FROM raw_forecasts)
SELECT 'logged_not_loaded' AS kind, path, lines FROM logged WHERE path NOT IN (SELECT path FROM loaded)
UNION ALL
SELECT 'loaded_not_logged', path, CAST(0 AS BIGINT) FROM loaded WHERE path NOT IN (SELECT path FROM logged)
"""

STALE_SITES_SQL = """
WITH last AS (SELECT metadata.location AS location,
                     max(TRY_CAST(left(metadata.ingestion_timestamp, 10) AS DATE)) AS lf
              FROM raw_forecasts WHERE metadata.location IS NOT NULL GROUP BY 1)
SELECT s.site_id, s.location, l.lf AS last_fetch_date,
       CAST(date_diff('day', l.lf, DATE '2025-03-14') AS INTEGER) AS days_stale
FROM sites s LEFT JOIN last l ON s.location = l.location
WHERE s.active AND (l.lf IS NULL OR l.lf < DATE '2025-03-12')
"""

UNREGISTERED_LOCATIONS_SQL = """
WITH f AS (SELECT metadata.location AS location, count(*) AS documents FROM raw_forecasts
           WHERE metadata.location IS NOT NULL GROUP BY 1)
SELECT 'unregistered' AS kind, location, documents FROM f
WHERE location NOT IN (SELECT location FROM sites WHERE location IS NOT NULL)
UNION ALL
SELECT DISTINCT 'never_fetched', location, CAST(0 AS BIGINT) FROM sites
WHERE active AND location NOT IN (SELECT location FROM f)
"""

LOCATION_NAME_VARIANTS_SQL = r"""
WITH d AS (SELECT metadata.location AS location, count(*) AS documents FROM raw_forecasts
           WHERE metadata.location IS NOT NULL GROUP BY 1),
s AS (SELECT location, count(*) AS sites FROM sites WHERE location IS NOT NULL GROUP BY 1),
t AS (SELECT lower(regexp_replace(coalesce(d.location, s.location), '^\s+|\s+$', '', 'g')) AS norm,
             coalesce(d.location, s.location) AS location, coalesce(documents, 0) AS documents,
             coalesce(sites, 0) AS sites
      FROM d FULL OUTER JOIN s ON d.location = s.location)
SELECT * FROM t WHERE norm IN (SELECT norm FROM t GROUP BY norm HAVING count(*) > 1)
"""

COORDINATE_MISMATCHES_SQL = """
WITH d AS (SELECT DISTINCT source_file, metadata.location AS location, metadata.latitude AS latitude,
                  metadata.longitude AS longitude FROM raw_forecasts),
p AS (SELECT d.*, s.site_id, greatest(abs(d.latitude - s.latitude), abs(d.longitude - s.longitude)) AS dist
      FROM d JOIN sites s ON d.location = s.location),
n AS (SELECT source_file, location, latitude, longitude, arg_min(site_id, (dist, site_id)) AS nearest_site_id,
             min(dist) AS distance_deg
      FROM p GROUP BY ALL)
SELECT * FROM n WHERE distance_deg > 0.01
"""

CURRENT_CONDITIONS_SQL = """
WITH r AS (SELECT metadata.location AS location, metadata.ingestion_timestamp AS ingestion_timestamp, load_timestamp,
                  source_file, raw_data."current" AS c
           FROM raw_forecasts WHERE raw_data."current" IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY location
        ORDER BY ingestion_timestamp DESC, load_timestamp DESC, source_file DESC) AS rn FROM r)
SELECT location, strptime(c.time, '%Y-%m-%dT%H:%M') AS current_time, c.temperature_2m AS temperature_fahrenheit,
       c.relative_humidity_2m AS humidity_percent, c.apparent_temperature AS apparent_temperature,
       c.precipitation AS precipitation_inches, c.weather_code AS weather_code, c.wind_speed_10m AS wind_speed_mph,
       ingestion_timestamp
FROM k WHERE rn = 1
"""

# DuckDB resolves a repeated wall time to the later instant; the CASE picks the earlier one.
HOURLY_IN_UTC_SQL = f"""
WITH f AS ({FLATTEN_HOURLY_SQL}), z AS (SELECT DISTINCT source_file, raw_data.timezone AS timezone FROM raw_forecasts),
k AS (SELECT f.*, z.timezone, row_number() OVER (PARTITION BY location, observation_timestamp
        ORDER BY ingestion_timestamp DESC, load_timestamp DESC, f.source_file DESC, hour_index DESC) AS rn
      FROM f JOIN z ON f.source_file = z.source_file)
SELECT location, observation_timestamp, timezone,
       CASE WHEN timezone(timezone, timezone(timezone, observation_timestamp) - INTERVAL 1 HOUR) = observation_timestamp
            THEN timezone(timezone, observation_timestamp) - INTERVAL 1 HOUR
            ELSE timezone(timezone, observation_timestamp) END AS observation_utc
FROM k WHERE rn = 1
"""

SITE_DAILY_SUMMARY_SQL = rf"""
WITH d AS (SELECT DISTINCT source_file, metadata.latitude AS lat, metadata.longitude AS lon,
                  lower(regexp_replace(metadata.location, '^\s+|\s+$', '', 'g')) AS norm FROM raw_forecasts),
n AS (SELECT source_file, site_id, s.location FROM d
      JOIN sites s ON norm = lower(regexp_replace(s.location, '^\s+|\s+$', '', 'g'))
      QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY
          CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN greatest(abs(lat - latitude), abs(lon - longitude)) END,
          site_id) = 1),
h AS (SELECT n.site_id, n.location, f.* EXCLUDE (location) FROM ({FLATTEN_HOURLY_SQL}) f JOIN n USING (source_file)
      QUALIFY row_number() OVER (PARTITION BY site_id, observation_timestamp
          ORDER BY ingestion_timestamp DESC, load_timestamp DESC, source_file DESC, hour_index DESC) = 1)
SELECT site_id, location, CAST(observation_timestamp AS DATE) AS observation_date,
       sign(sum(t)) * ((2 * abs(sum(t)) + 1000 * count(*)) // (2000 * count(*))) / 10.0 AS avg_temperature,
       CAST(round(CAST(min(temperature_fahrenheit) AS DECIMAL(18, 4)), 1) AS DOUBLE) AS min_temperature,
       CAST(round(CAST(max(temperature_fahrenheit) AS DECIMAL(18, 4)), 1) AS DOUBLE) AS max_temperature,
       CAST(round(sum(CAST(precipitation_inches AS DECIMAL(18, 4))), 2) AS DOUBLE) AS total_precipitation,
       count(*) AS num_observations
FROM (SELECT *, CAST(round(temperature_fahrenheit * 10000) AS BIGINT) AS t FROM h WHERE is_valid_temperature) GROUP BY ALL
"""
