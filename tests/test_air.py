from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import air as ops
from tessera.plans import air
from tests.oracle import assert_same

ORACLE_CASES = [
    (air.sensor_catalog, air.SENSOR_CATALOG_SQL, False),
    (air.enrich, air.ENRICHED_READINGS_SQL, False),
    (air.cities_below_peak, air.CITIES_BELOW_PEAK_SQL, True),
    (air.hourly_peak, air.HOURLY_PEAK_SQL, False),
    (air.city_ranking, air.CITY_RANKING_SQL, False),
    (air.parameter_stats, air.PARAMETER_STATS_SQL, False),
    (air.misfiled_readings, air.MISFILED_READINGS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_air_jobs_match_sql(spark, request, job, sql, ordered, which):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables, ordered=ordered)


def test_cities_below_peak_is_non_trivial(spark, sf001):
    rows = air.cities_below_peak(spark, sf001).collect()
    assert rows
    means = [r.mean_value for r in rows]
    assert means == sorted(means, reverse=True)


LOC_SCHEMA = "id bigint, locality string, country struct<id:int,code:string,name:string>, sensors array<struct<id:bigint,name:string>>"


def _locations(spark):
    rows = [
        (1, "Berlin", (2, "DE", "Germany"), [(11, "a"), (12, "b")]),
        (2, "NULL", (1, "PL", "Poland"), [(21, "a")]),
        (3, None, (1, "PL", "Poland"), [(31, "a")]),
        (4, "Kraków ", None, [(41, "a")]),
        (5, "Gdańsk", (1, "PL", "Poland"), []),
        (6, "Gdańsk", (1, "PL", "Poland"), None),
        (7, "Łódź", (1, "PL", "Poland"), [(71, "a")]),
        (7, "Łódź", (1, "PL", "Poland"), [(71, "a")]),
    ]
    return spark.createDataFrame(rows, LOC_SCHEMA)


def test_catalog_edge_cases(spark):
    got = sorted(ops.air_sensor_catalog(_locations(spark)).collect(), key=lambda r: r.sensors_id)
    assert [(r.sensors_id, r.city, r.country) for r in got] == [
        (11, "Berlin", "Germany"),
        (12, "Berlin", "Germany"),
        (41, "Kraków ", None),
        (71, "Łódź", "Poland"),
        (71, "Łódź", "Poland"),
    ]


def test_enrich_parses_values_and_keeps_unknown_sensors(spark):
    readings = spark.createDataFrame(
        [
            ("11", "2024-11-01T10:00:00+01:00", "pm25", "u", " 12.5 ", 1, 2024, 11),
            ("11", "2024-11-01T10:00:00+01:00", "pm25", "u", "-999", 1, 2024, 11),
            ("11", "2024-11-01T10:00:00+01:00", "pm25", "u", "1,5", 1, 2024, 11),
            ("11", "2024-11-01T10:00:00+01:00", "pm25", "u", "NaN", 1, 2024, 11),
            ("999", "2024-11-01T10:00:00+01:00", "pm25", "u", "3", 1, 2024, 11),
            ("x1", "2024-11-01T10:00:00+01:00", "pm25", "u", "4e1", 1, 2024, 11),
        ],
        "sensors_id string, datetime string, parameter string, units string, value string, locationid bigint, year int, month int",
    )
    catalog = ops.air_sensor_catalog(_locations(spark))
    got = ops.air_enrich(readings, catalog).orderBy("sensors_id", "value").collect()
    values = [(r.sensors_id, r.value, r.city) for r in got]
    assert ("11", 12.5, "Berlin") in values
    assert ("11", -999.0, "Berlin") in values
    assert ("11", None, "Berlin") in values
    assert ("999", 3.0, None) in values
    assert ("x1", 40.0, None) in values
    assert len(got) == 6


def test_hourly_peak_cuts_in_utc(spark):
    enriched = spark.createDataFrame(
        [
            ("2024-11-01T14:30:00+05:30", "pm10", 5.0, "A"),
            ("2024-11-01T09:10:00Z", "pm10", 7.0, "A"),
            ("2024-11-01T09:10:00", "pm10", 70.0, "A"),
            ("11/03/2024 14:00", "pm10", 80.0, "A"),
        ],
        "datetime string, parameter string, value double, city string",
    )
    got = ops.air_hourly_peak(enriched).collect()
    assert len(got) == 1
    assert got[0].max_value == 7.0
    assert got[0].hour.hour == 9


def test_city_ranking_keeps_ties(spark):
    enriched = spark.createDataFrame(
        [("A", "pm25", v) for v in [10.0, 10.0, 8.0, 1.0]],
        "city string, parameter string, value double",
    ).withColumn("country", F.lit("X"))
    got = ops.air_city_ranking(enriched, n=2).collect()
    assert [(r.city, r.top_mean, r.kept) for r in got] == [("A", 10.0, 2)]
    got = ops.air_city_ranking(enriched, n=3).collect()
    assert [(r.city, r.kept) for r in got] == [("A", 3)]


def test_city_ranking_limits_before_the_shuffle(spark, sf001):
    plan = air.city_ranking(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_hourly_peak_pooled_over_matching_cities(spark):
    enriched = spark.createDataFrame(
        [
            ("2024-11-01T09:10:00Z", "pm10", 5.0, "Berlin"),
            ("2024-11-01T09:20:00Z", "pm10", 9.0, "Bernstadt"),
            ("2024-11-01T09:30:00Z", "pm10", 99.0, "Oberwald"),
        ],
        "datetime string, parameter string, value double, city string",
    )
    got = ops.air_hourly_peak(enriched, city_like="Ber", by_city=False).collect()
    assert [(r.city, r.max_value) for r in got] == [("Ber", 9.0)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refined_archive_accounts_for_every_row(spark, request, which, tmp_path):
    tables, out = request.getfixturevalue(which), str(tmp_path / "refined")
    clean = air.refine_archive(spark, tables, out)
    assert_same(clean, air.REFINED_READINGS_SQL, tables)
    assert any(name.startswith("day=") for name in os.listdir(f"{out}/readings"))
    raw = spark.read.parquet(f"{tables}/readings.parquet")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.columns == raw.columns and quarantine.exceptAll(raw).count() == 0
    # What the quarantine leaves of the input refines to the same readings and nothing else.
    again, bad = ops.refine_readings(raw.exceptAll(quarantine))
    assert bad.count() == 0 and again.exceptAll(clean).count() == clean.exceptAll(again).count() == 0


def test_one_reading_written_in_two_ways(spark):
    """Made-up rows: the same reading in two zones and spellings, and three that are none."""
    kind = "sensors_id string, datetime string, parameter string, units string, value string, locationid long, year int, month int"
    same = [("7", "2024-11-01T00:30:00+01:00", "pm10", "u", "5.0", 1, 2024, 11), ("07", "2024-10-31T23:30:00Z", "pm10", "u", "5.00", 1, 2024, 10)]
    bad = [("7.0", same[0][1], "pm10", "u", "5", 1, 2024, 11), ("7", "2024-11-31T00:00:00Z", "pm10", "u", "5", 1, 2024, 11),
           ("7", same[0][1], "pm10", "u", "5,0", 1, 2024, 11)] * 2
    clean, quarantine = ops.refine_readings(spark.createDataFrame(same + bad, kind))
    assert [(r.sensors_id, str(r.day), r.value) for r in clean.collect()] == [(7, "2024-10-31", 5.0)]
    assert sorted(map(tuple, quarantine.collect())) == sorted(bad)


def _most_tasks(spark, group, run):
    """The result of ``run`` and the most tasks that one of its stages had."""
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        result = run()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return result, max(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))


def test_archive_of_many_small_files_takes_few_tasks(spark, tmp_path):
    """Made-up readings, each in a folder of its own."""
    for i in range(1, 201):
        folder = tmp_path / "archive" / f"locationid={i}" / "year=2024" / "month=11"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(f"sensors_id,datetime,parameter,units,value\n{i},t,pm25,u,{i}\n")
    (tmp_path / "places.json").write_text(json.dumps(
        [{"id": i, "locality": "Bern" if i == 200 else f"City {i % 2}", "country": {"name": "Poland"}, "sensors": [{"id": i}]}
         for i in range(1, 201)]))
    root, few = str(tmp_path / "archive"), 4 * spark.sparkContext.defaultParallelism
    month, tasks = _most_tasks(spark, "list", lambda: air.archive_month(spark, root, 2024, 11))
    assert tasks <= few and month.count() == 200
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")  # a task for each file
    try:
        below = air.cities_below_peak_from_archive(spark, root, str(tmp_path / "places.json"))
        rows, tasks = _most_tasks(spark, "compare", below.collect)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks <= few and [tuple(r) for r in rows] == [("City 0", 100.0), ("City 1", 100.0)]
