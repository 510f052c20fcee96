"""Air-quality jobs over the ``readings`` and ``locations`` tables.

Each job takes a SparkSession and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import air
from tessera.session import configure, read_table, work_path
from tessera.sources.files import cache_table, scan_csv_archive, scan_json_array


def enriched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    catalog = air.air_sensor_catalog(read_table(spark, tables_dir, "locations"))
    return air.air_enrich(read_table(spark, tables_dir, "readings"), catalog)


def sensor_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return air.air_sensor_catalog(read_table(spark, tables_dir, "locations"))


def enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_readings(spark, tables_dir)


def cities_below_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air.air_cities_below_peak(enriched_readings(spark, tables_dir))


def cities_below_peak_from_archive(
    spark: SparkSession,
    archive_root: str,
    catalogue_path: str,
    country: str = "Poland",
    city_like: str = "Ber",
    parameter: str = "pm25",
) -> DataFrame:
    """The city comparison as run on landed files: the gzip CSV archive under
    ``locationid=/year=/month=`` folders and the JSON array catalogue. The readings of the one
    parameter are cached, without the columns that nothing reads, so that the peak and the
    means share one scan. They are put together before, as an archive has many small files and
    each later step would start a task for every few of them."""
    configure(spark)
    readings = scan_csv_archive(spark, archive_root)
    catalog = air.air_sensor_catalog(scan_json_array(spark, catalogue_path))
    chosen = air.air_enrich(readings.where(F.col("parameter") == parameter), catalog)
    enriched = cache_table(chosen.select("parameter", "value", "city", "country").hint("rebalance"))
    return air.air_cities_below_peak(enriched, country, city_like, parameter)


def archive_month(spark: SparkSession, archive_root: str, year: int, month: int) -> DataFrame:
    """One month of the readings archive; only that month's folders are listed and read."""
    configure(spark)
    return scan_csv_archive(spark, archive_root, f"locationid=*/year={year}/month={month}")


def refine_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the raw ``readings`` into a clean table below ``out_dir`` (by default a new folder in
    the checkpoint folder) and return it.

    ``readings`` there is filed by the day of measurement and ``quarantine`` holds the rows that
    are no readings. Before the write, days are dealt out so that a busy one fills several
    files and a quiet one a single file."""
    configure(spark)
    out_dir = out_dir or work_path(spark, "refined-readings")
    clean, quarantine = air.refine_readings(read_table(spark, tables_dir, "readings"))
    columns = clean.columns
    clean.hint("rebalance", "day").write.partitionBy("day").parquet(f"{out_dir}/readings")
    quarantine.write.parquet(f"{out_dir}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{out_dir}/readings").select(*columns)


def locations_from_json(spark: SparkSession, catalogue_path: str) -> DataFrame:
    configure(spark)
    return scan_json_array(spark, catalogue_path)


def misfiled_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return air.air_misfiled_readings(read_table(spark, tables_dir, "readings"))


def hourly_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air.air_hourly_peak(enriched_readings(spark, tables_dir))


def city_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air.air_city_ranking(enriched_readings(spark, tables_dir))


def parameter_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air.air_parameter_stats(enriched_readings(spark, tables_dir))


SENSOR_CATALOG_SQL = r"""
WITH flat AS (
  SELECT locality, country, unnest(sensors) AS s
  FROM locations
  WHERE locality IS NOT NULL AND locality <> 'NULL'
)
SELECT s.id AS sensors_id, locality AS city, country.name AS country FROM flat
"""

ENRICHED_READINGS_SQL = rf"""
WITH cat AS ({SENSOR_CATALOG_SQL}),
r AS (
  SELECT *,
    CASE WHEN regexp_full_match(sensors_id, '[+-]?[0-9]+')
         THEN TRY_CAST(sensors_id AS BIGINT) END AS k,
    CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(value) AS DOUBLE) END AS v
  FROM readings
)
SELECT r.sensors_id, r.datetime, r.parameter, r.units, r.v AS value,
       r.locationid, r.year, r.month, cat.city, cat.country
FROM r LEFT JOIN cat ON r.k = cat.sensors_id
"""

CITIES_BELOW_PEAK_SQL = rf"""
WITH e AS ({ENRICHED_READINGS_SQL}),
base AS (SELECT * FROM e WHERE parameter = 'pm25' AND value IS NOT NULL)
SELECT city, avg(value) AS mean_value
FROM base
WHERE country = 'Poland'
GROUP BY city
HAVING avg(value) < (SELECT max(value) FROM base WHERE strpos(city, 'Ber') > 0)
ORDER BY mean_value DESC, city
"""

HOURLY_PEAK_SQL = rf"""
WITH e AS ({ENRICHED_READINGS_SQL}),
base AS (
  SELECT city, value,
    date_trunc('hour', CASE WHEN regexp_full_match(datetime,
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
      THEN TRY_CAST(datetime AS TIMESTAMPTZ) END) AS hour
  FROM e
  WHERE parameter = 'pm10' AND value IS NOT NULL AND city IS NOT NULL
)
SELECT city, hour, max(value) AS max_value
FROM base WHERE hour IS NOT NULL
GROUP BY city, hour
ORDER BY hour, city
"""

CITY_RANKING_SQL = rf"""
WITH e AS ({ENRICHED_READINGS_SQL}),
ranked AS (
  SELECT city, value, rank() OVER (PARTITION BY city ORDER BY value DESC) AS rk
  FROM e WHERE parameter = 'pm25' AND value IS NOT NULL AND city IS NOT NULL
)
SELECT city, avg(value) AS top_mean, count(*) AS kept
FROM ranked WHERE rk <= 10
GROUP BY city
ORDER BY top_mean DESC, city
"""

PARAMETER_STATS_SQL = rf"""
WITH e AS ({ENRICHED_READINGS_SQL})
SELECT city, parameter, count(*) AS readings, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value
FROM e WHERE city IS NOT NULL AND value IS NOT NULL
GROUP BY city, parameter
"""

MISFILED_READINGS_SQL = r"""
WITH t AS (
  SELECT year, month,
    CASE WHEN regexp_full_match(datetime,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
      THEN TRY_CAST(datetime AS TIMESTAMPTZ) END AS ts
  FROM readings
)
SELECT year AS folder_year, month AS folder_month,
       CAST(year(ts) AS INTEGER) AS reading_year, CAST(month(ts) AS INTEGER) AS reading_month,
       count(*) AS readings
FROM t
WHERE ts IS NOT NULL AND (year <> year(ts) OR month <> month(ts))
GROUP BY 1, 2, 3, 4
"""

REFINED_READINGS_SQL = r"""
WITH r AS (
  SELECT CASE WHEN regexp_full_match(sensors_id, '[+-]?[0-9]+') THEN TRY_CAST(sensors_id AS BIGINT) END AS sensors_id,
         CASE WHEN regexp_full_match(datetime,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
           THEN TRY_CAST(datetime AS TIMESTAMPTZ) END AS measured_at,
         parameter, units,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS value, locationid
  FROM readings
)
SELECT DISTINCT sensors_id, measured_at, CAST(measured_at AS DATE) AS day, parameter, units, value, locationid
FROM r WHERE sensors_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL
"""
