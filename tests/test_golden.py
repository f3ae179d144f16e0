"""A hand-worked example end to end, the edge rules, and growth over daily loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revcast import schemas
from revcast.functions import rules
from revcast.functions.series import HOURLY_TIME_FORMAT, parse_wall_clock
from revcast.operators import summaries
from revcast.operators.merge import insert_new, upsert
from revcast.plans import revisions, silver

UTC = dt.timezone.utc
AT = dt.datetime(2025, 1, 3, tzinfo=UTC)


def envelope(fetched, times, temps, hums, rains, path, loaded, location="Testville_TV", daily=None):
    # A made-up forecast document with only the fields the pipeline reads.
    n = len(times)
    hourly = {"time": times, "temperature_2m": temps, "relative_humidity_2m": hums,
              "precipitation_probability": [10] * n, "precipitation": rains, "weather_code": [1] * n}
    raw = {"latitude": 1.0, "longitude": 2.0, "generationtime_ms": 0.1, "utc_offset_seconds": 0, "timezone": "UTC",
           "timezone_abbreviation": "UTC", "elevation": 1.0, "current": None, "hourly": hourly, "daily": daily}
    meta = {"ingestion_timestamp": fetched, "source_api": "https://forecast.example.net/v1/forecast",
            "location": location, "latitude": 1.0, "longitude": 2.0, "ingestion_version": "1.0"}
    return {"source_file": path, "load_timestamp": loaded, "bronze_version": "1.0", "metadata": meta, "raw_data": raw}


@pytest.fixture()
def golden_bronze(spark):
    rows = [
        envelope("2024-12-30T06:00:00", ["2024-12-30T00:00", "2024-12-30T01:00", "2024-12-31T00:00"],
                 [60.0, 70.0, 10.0], [50, 150, 40], [0.05, 0.05, 0.0], "/a.json", dt.datetime(2024, 12, 30, 7, tzinfo=UTC)),
        envelope("2024-12-31T06:00:00", ["2024-12-31T00:00", "2024-12-31T01:00", "2025-01-02T00:00"],
                 [95.0, 131.0, 80.0], [40, 40, None], [0.11, 0.5, None], "/b.json", dt.datetime(2024, 12, 31, 7, tzinfo=UTC)),
    ]
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_golden_example(spark, golden_bronze):
    hourly = silver.newest_hourly(silver.flatten_hourly_rows(golden_bronze), AT)
    assert golden_bronze.count() == 2 and hourly.count() == 5
    daily = summaries.gold_daily(hourly, AT).orderBy("observation_date").collect()
    got = [(str(r.observation_date), r.day_number, r.avg_temperature, r.min_temperature, r.max_temperature,
            r.temperature_range, r.temperature_category, r.temp_change_from_prev_day, r.avg_humidity,
            r.total_precipitation, r.is_hot_day, r.is_rainy_day, r.num_observations) for r in daily]
    assert got == [
        ("2024-12-30", 1, 65.0, 60.0, 70.0, 10.0, "Mild", None, 100.0, 0.1, False, False, 2),
        ("2024-12-31", 2, 95.0, 95.0, 95.0, 0.0, "Very Hot", 30.0, 40.0, 0.11, True, True, 1),
        ("2025-01-02", 3, 80.0, 80.0, 80.0, 0.0, "Hot", -15.0, None, None, False, False, 1),
    ]
    weekly = summaries.weekly_rollup(summaries.gold_daily(hourly, AT)).orderBy("year").collect()
    got = [(r.year, r.week_of_year, str(r.week_start_date), r.weekly_avg_temperature, r.weekly_min_temperature,
            r.weekly_max_temperature, r.weekly_avg_humidity, r.weekly_total_precipitation, r.num_days_in_week)
           for r in weekly]
    assert got == [
        (2024, 1, "2024-12-30 00:00:00", 80.0, 60.0, 95.0, 70.0, 0.21, 2),
        (2025, 1, "2024-12-30 00:00:00", 80.0, 80.0, 80.0, None, None, 1),
    ]


def test_range_flags_and_categories(spark):
    df = spark.createDataFrame([(-50.1, -1), (-50.0, 0), (130.0, 100), (130.1, 101), (None, None)],
                               "temperature_fahrenheit double, humidity_percent long")
    got = [(r.is_valid_temperature, r.is_valid_humidity) for r in rules.flag_ranges(df).collect()]
    assert got == [(False, False), (True, True), (True, True), (False, False), (False, False)]
    avgs = spark.createDataFrame([(59.9,), (60.0,), (70.0,), (80.0,), (90.0,), (None,)], "a double")
    assert [r[0] for r in avgs.select(rules.categorize("a")).collect()] == ["Cool", "Mild", "Warm", "Hot", "Very Hot",
                                                                             "Cool"]


def test_short_array_pads_and_null_array_drops(spark):
    rows = [envelope("2025-01-01T06:00:00", ["2025-01-01T00:00", "2025-01-01T01:00"], [1.0], [5, 6], [0.0, 0.0],
                     "/short.json", AT),
            envelope("2025-01-01T06:00:00", ["2025-01-01T00:00"], None, [5], [0.0], "/null.json", AT)]
    flat = silver.flatten_hourly_rows(spark.createDataFrame(rows, schemas.BRONZE)).collect()
    assert [(r.source_file, r.hour_index, r.temperature_fahrenheit) for r in flat] == [
        ("/short.json", 0, 1.0), ("/short.json", 1, None)]


def test_skipped_wall_clock_stays_in_a_daylight_saving_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("2024-03-10T02:00",)], "t string").select(
            parse_wall_clock("t", HOURLY_TIME_FORMAT).cast("string").alias("p"))
        assert df.first().p == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_insert_only_merge_keeps_loaded_paths(spark, golden_bronze):
    relanded = golden_bronze.where("source_file = '/a.json'").withColumn("bronze_version", F.lit("changed"))
    assert insert_new(golden_bronze, relanded, ["source_file"]).count() == 0
    new = golden_bronze.withColumn("source_file", F.lit("/c.json"))
    assert insert_new(golden_bronze, new, ["source_file"]).count() == 2


def test_upsert_null_keys(spark):
    target = spark.createDataFrame([(None, 1, "old"), ("x", 1, "old")], "k string, t int, v string")
    source = spark.createDataFrame([(None, 1, "new"), ("x", 1, "new")], "k string, t int, v string")
    def rows(df):
        return sorted((r.k or "", r.v) for r in df.collect())

    assert rows(upsert(target, source, ["k", "t"])) == [("", "new"), ("", "old"), ("x", "new")]
    twice = upsert(upsert(target, source, ["k", "t"]), source, ["k", "t"])
    assert rows(twice) == [("", "new"), ("", "new"), ("", "old"), ("x", "new")]
    safe = upsert(upsert(target, source, ["k", "t"], null_safe=True), source, ["k", "t"], null_safe=True)
    assert rows(safe) == [("", "new"), ("x", "new")]


def test_two_envelopes_in_one_load_later_fetch_wins_daily(spark):
    day = {"time": ["2025-01-01"], "temperature_2m_max": [1.0], "temperature_2m_min": [0.0],
           "precipitation_sum": [0.0], "weather_code": [1]}
    later = dict(day, temperature_2m_max=[2.0])
    rows = [envelope("2025-01-01T06:00:00", [], [], [], [], "/z.json", AT, daily=day),
            envelope("2025-01-01T07:00:00", [], [], [], [], "/a.json", AT, daily=later)]
    kept = silver.newest_daily(silver.flatten_daily_rows(spark.createDataFrame(rows, schemas.BRONZE)), AT).collect()
    assert [r.max_temperature_fahrenheit for r in kept] == [2.0]


def test_repair_in_place_overwrites_the_table_it_reads(spark, scratch):
    from revcast.plans import quality
    from revcast.sources.tables import read_table

    path = f"{scratch}/silver_hourly"
    row = (None, dt.datetime(2025, 1, 1), 1.0, 1, 0.0, 1, 1, True, True, "2025-01-01T06:00:00", AT, AT)
    spark.createDataFrame([row, row, ("x",) + row[1:]], schemas.SILVER_HOURLY).write.parquet(path)
    assert quality.repair_table_in_place(spark, path).count() == 2
    assert read_table(spark, path).count() == 2


def _plan(df):
    return df._jdf.queryExecution().toString().split("== Physical Plan ==")[1]


def _odd_documents(spark):
    """Made-up documents: hours that start late in a day, return to an earlier date, have no time, or are cut short."""
    def document(path, times, temperatures):
        rest = [1] * len(times)
        hourly = {"time": times, "temperature_2m": temperatures, "relative_humidity_2m": rest, "precipitation_probability": rest,
                  "precipitation": [0.5] * len(times), "weather_code": rest}
        return {"source_file": path, "load_timestamp": AT, "bronze_version": "1.0",
                "metadata": {"location": "A", "ingestion_timestamp": f"2025-01-0{path[-1]}T00:00:00"}, "raw_data": {"hourly": hourly}}

    times = ["2025-01-01T23:00", "2025-01-02T00:00", "2025-01-02T01:00", None, "2025-01-01T22:00"]
    rows = [document("/1", times, [1.0] * 5), document("/2", times[:2], [1.0, 2.0, 3.0, 4.0]), document("/3", [], []), document("/4", times, None)]
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_hours_by_day_are_the_flattened_hours(spark):
    documents = _odd_documents(spark)
    flat = silver.flatten_hourly_rows(documents)
    by_day = silver.hours_by_day(documents)
    assert sorted(map(str, by_day.select(flat.columns).collect())) == sorted(map(str, flat.collect()))
    assert by_day.where("not observation_date <=> to_date(observation_timestamp)").isEmpty()


def test_documents_are_moved_before_they_become_hours(spark, tmp_path):
    """Operators are printed last one first: the only exchange comes after the explode in print."""
    _odd_documents(spark).write.parquet(str(tmp_path / "raw_forecasts.parquet"))
    for job in (revisions.hourly_versions, revisions.hourly_revision_stats):
        plan = _plan(job(spark, str(tmp_path)))
        assert plan.count("Exchange ") == 1 and plan.index("Generate ") < plan.index("Exchange ")


def test_more_documents_are_dealt_to_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(silver, "DOCUMENTS_A_PARTITION", 1)
    documents = _odd_documents(spark)
    many = documents.union(documents).union(documents)
    assert silver.hours_by_day(many).rdd.getNumPartitions() == many.count() == 12


def test_newest_revisions_are_moved_as_days(spark, tmp_path):
    documents = _odd_documents(spark)
    documents.write.parquet(str(tmp_path / "raw_forecasts.parquet"))
    stored = spark.read.parquet(str(tmp_path / "raw_forecasts.parquet"))
    newest = silver.newest_hourly(silver.hours_by_day(stored), AT)
    plan = _plan(newest)
    assert plan.count("Exchange ") == 1 and plan.index("Generate ") < plan.index("Exchange ")
    by_hour = silver.newest_hourly(silver.flatten_hourly_rows(documents), AT)
    assert sorted(map(str, newest.collect())) == sorted(map(str, by_hour.collect()))


def test_days_that_a_newer_document_revises_are_left_out(spark):
    documents = _odd_documents(spark)
    again = documents.withColumn("source_file", F.concat("source_file", F.lit("9")))
    both = documents.union(again)
    kept = silver.hours_by_day(both, newest=True)
    assert kept.where("length(source_file) = 2").isEmpty() and kept.count() < silver.hours_by_day(again).count()
    newest = silver.newest_hourly(kept, AT)
    assert sorted(map(str, newest.collect())) == sorted(map(str, silver.newest_hourly(silver.flatten_hourly_rows(both), AT).collect()))


def test_series_that_are_not_used_are_not_moved(spark, tmp_path):
    _odd_documents(spark).write.parquet(str(tmp_path / "raw"))
    hours = silver.hours_by_day(spark.read.parquet(str(tmp_path / "raw")))
    assert "slice(_series_weather_code" in _plan(hours)
    assert "slice(_series_weather_code" not in _plan(hours.select("location", "observation_timestamp", "temperature_fahrenheit"))


def test_upsert_summary_reads_stored_revisions(spark, tmp_path):
    _odd_documents(spark).write.parquet(str(tmp_path / "raw_forecasts.parquet"))
    summary = revisions.upsert_change_summary(spark, str(tmp_path))
    assert "Generate " not in _plan(summary)
    assert [tuple(r) for r in summary.collect()] == [("A", 5, 0, 0, 0)]
