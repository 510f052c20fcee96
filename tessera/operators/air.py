"""Air-quality analytics over a nested sensor catalogue and long-format readings.

The catalogue is flattened with ``explode`` on the executors, readings are enriched by an
equi-join that Spark may broadcast when the catalogue's measured size is under the
broadcast threshold (and sort-merge joins otherwise, with adaptive skew splitting for the
one very busy sensor), and every aggregate is partial before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import cast_number, iso_to_hour, iso_to_timestamp, parse_whole_number


def air_sensor_catalog(locations: DataFrame) -> DataFrame:
    """One (sensors_id, city, country) row per sensor of every located catalogue record.

    Records whose locality is null or the text 'NULL' give no rows; so do records with an
    empty or null sensor list. Repeated records and sensors listed twice stay repeated.
    """
    located = locations.where(F.col("locality").isNotNull() & (F.col("locality") != "NULL"))
    return located.select(
        F.explode("sensors").alias("sensor"),
        F.col("locality").alias("city"),
        F.col("country.name").alias("country"),
    ).select(
        F.col("sensor.id").alias("sensors_id"),
        "city",
        "country",
    )


def air_enrich(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every reading with its city and country, and its value as a double.

    The text sensor id is matched as a whole number; readings of unknown sensors keep one
    row with null city and country. Values that are not plain decimal numbers become null.
    """
    cat = catalog.select(
        F.col("sensors_id").alias("_sensor_key"), "city", "country"
    )
    keyed = readings.withColumn("_sensor_key", parse_whole_number("sensors_id"))
    joined = keyed.join(cat, on="_sensor_key", how="left")
    return joined.select(
        "sensors_id",
        "datetime",
        "parameter",
        "units",
        cast_number("value").alias("value"),
        "locationid",
        "year",
        "month",
        "city",
        "country",
    )


def refine_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings, each once, and the rows that are none.

    A row is a reading when its sensor id is a whole number, its time an instant and its
    value a number. Rows that agree in sensor, instant, parameter, units, value and location
    are one reading, however they are written and wherever they are filed; ``day`` is the UTC
    date of the instant. Every other row goes to the second table, with its columns as they
    came and repeats kept, so no row is unaccounted for.
    """
    typed = readings.select(
        F.struct(*readings.columns).alias("row"), parse_whole_number("sensors_id").alias("sensors_id"),
        iso_to_timestamp("datetime").alias("measured_at"), "parameter", "units", cast_number("value").alias("value"),
        "locationid",
    )
    good = F.col("sensors_id").isNotNull() & F.col("measured_at").isNotNull() & F.col("value").isNotNull()
    clean = typed.where(good).select(
        "sensors_id", "measured_at", F.to_date("measured_at").alias("day"), "parameter", "units", "value", "locationid"
    ).distinct()
    return clean, typed.where(~good).select("row.*")


def _measured(enriched: DataFrame, parameter: str) -> DataFrame:
    return enriched.where((F.col("parameter") == parameter) & F.col("value").isNotNull())


def air_cities_below_peak(
    enriched: DataFrame,
    country: str = "Poland",
    city_like: str = "Ber",
    parameter: str = "pm25",
) -> DataFrame:
    """Cities of ``country`` whose mean reading is strictly below the peak reading of all
    cities containing ``city_like``, by descending mean. Empty when no city matches.

    The peak is a scalar subquery of the same lazy plan, so nothing returns to the driver
    between the two aggregates.
    """
    base = _measured(enriched, parameter)
    peak = base.where(F.col("city").contains(city_like)).agg(F.max("value"))
    means = (
        base.where(F.col("country") == country)
        .groupBy("city")
        .agg(F.avg("value").alias("mean_value"))
    )
    return (
        means.where(F.col("mean_value") < peak.scalar())
        .orderBy(F.desc("mean_value"), F.asc("city"))
    )


def air_hourly_peak(
    enriched: DataFrame,
    parameter: str = "pm10",
    city_like: str | None = None,
    by_city: bool = True,
) -> DataFrame:
    """Highest reading per city and UTC hour, by ascending hour then city.

    ``city_like`` keeps only cities containing that text; ``by_city=False`` pools those
    cities into one series per hour, labelled with ``city_like``.
    """
    rows = _measured(enriched, parameter).where(F.col("city").isNotNull())
    if city_like is not None:
        rows = rows.where(F.col("city").contains(city_like))
    rows = rows.withColumn("hour", iso_to_hour("datetime")).where(F.col("hour").isNotNull())
    if not by_city:
        rows = rows.withColumn("city", F.lit(city_like))
    return (
        rows.groupBy("city", "hour")
        .agg(F.max("value").alias("max_value"))
        .orderBy("hour", "city")
    )


def air_city_ranking(
    enriched: DataFrame,
    n: int = 10,
    parameter: str = "pm25",
    highest: bool = True,
    countries: list[str] | None = None,
) -> DataFrame:
    """Cities by the mean of their ``n`` most extreme readings, descending.

    Readings are ranked per city with ``rank`` (ties share a rank, the next skips), and
    ranks up to ``n`` are kept, so ties can keep more than ``n``. Filtering directly on the
    rank lets Spark insert a per-city limit before the shuffle, so a city holding a large
    share of all readings ships only its few best rows per partition.
    """
    rows = _measured(enriched, parameter).where(F.col("city").isNotNull())
    if countries is not None:
        rows = rows.where(F.col("country").isin(countries))
    order = F.desc("value") if highest else F.asc("value")
    w = Window.partitionBy("city").orderBy(order)
    kept = rows.select("city", "value", F.rank().over(w).alias("_rank")).where(
        F.col("_rank") <= n
    )
    return (
        kept.groupBy("city")
        .agg(F.avg("value").alias("top_mean"), F.count("*").alias("kept"))
        .orderBy(F.desc("top_mean"), F.asc("city"))
    )


def air_parameter_stats(enriched: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean of each parameter per city."""
    rows = enriched.where(F.col("city").isNotNull() & F.col("value").isNotNull())
    return rows.groupBy("city", "parameter").agg(
        F.count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def air_misfiled_readings(readings: DataFrame) -> DataFrame:
    """Readings whose folder (year, month) differs from the UTC month of their own
    timestamp, counted per folder month and reading month.

    The archive is foldered by arrival, so late readings land in a later folder; this is
    the table that says which folders hold whose readings. Readings whose timestamp does
    not parse are left out.
    """
    stamped = readings.select(
        "year", "month", iso_to_timestamp("datetime").alias("_ts")
    ).where(F.col("_ts").isNotNull())
    dated = stamped.select(
        F.col("year").alias("folder_year"),
        F.col("month").alias("folder_month"),
        F.year("_ts").alias("reading_year"),
        F.month("_ts").alias("reading_month"),
    )
    misfiled = dated.where(
        (F.col("folder_year") != F.col("reading_year")) | (F.col("folder_month") != F.col("reading_month"))
    )
    return misfiled.groupBy("folder_year", "folder_month", "reading_year", "reading_month").agg(
        F.count("*").alias("readings")
    )
