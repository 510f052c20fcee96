"""Batch file sources: text lines, CSV in its three shapes, folder archives and JSON arrays.

Schemas are declared wherever the shape is known, so no extra inference pass runs over the
data; inference is only used where the caller asks for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field names of the header-less airport list, by position.
AIRPORT_FIELDS = [
    "airport_id", "name", "city", "country", "iata", "icao", "latitude", "longitude",
    "altitude", "timezone", "dst", "tz", "type", "source",
]

AIRPORT_SCHEMA = T.StructType([
    T.StructField("airport_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("iata", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("source", T.StringType()),
])

# Text fields of an archive CSV file, then the folder columns its path carries.
READING_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("sensors_id", T.StringType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("locationid", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

LOCATION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("country", T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("sensors", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]))),
])

# Quotes are doubled inside quoted fields. Records spanning lines make a file unsplittable,
# so multi-line parsing is only switched on where a field may hold a line break.
_CSV_QUOTING = {"quote": '"', "escape": '"'}

LISTING_TASKS_PER_CORE = 4
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a single ``value`` column."""
    return spark.read.text(path)


def scan_csv_inferred(
    spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False
) -> DataFrame:
    """CSV with a header line; column types inferred by an extra pass."""
    return spark.read.csv(
        path, header=True, inferSchema=True, sep=sep, multiLine=multi_line, **_CSV_QUOTING
    )


def scan_csv_headerless(
    spark: SparkSession,
    path: str,
    schema: T.StructType = AIRPORT_SCHEMA,
    multi_line: bool = True,
) -> DataFrame:
    """Header-less CSV with names and types applied by position from ``schema``."""
    return spark.read.csv(
        path, header=False, schema=schema, multiLine=multi_line, **_CSV_QUOTING
    )


def scan_csv_strings(
    spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False
) -> DataFrame:
    """CSV with a header line; every column read as text."""
    return spark.read.csv(
        path, header=True, inferSchema=False, sep=sep, multiLine=multi_line, **_CSV_QUOTING
    )


def _folder_value(field: T.StructField) -> Column:
    """The value of a ``name=value`` folder on a row's file path, null where there is none."""
    value = F.nullif(F.regexp_extract(
        "_metadata.file_path", f"/{field.name}=(?!__HIVE_DEFAULT_PARTITION__/)([^/]*)/", 1), F.lit(""))
    if isinstance(field.dataType, T.StringType):  # escaped in the folder's name, and that in the path
        for _ in range(2):
            value = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return value.cast(field.dataType).alias(field.name)


def scan_csv_archive(
    spark: SparkSession,
    root: str,
    glob: str | None = None,
    schema: T.StructType = READING_ARCHIVE_SCHEMA,
    folders: Sequence[str] = ("locationid", "year", "month"),
) -> DataFrame:
    """Compressed CSV files with a header under ``key=value`` folders.

    The values of ``folders`` become typed columns after those of the files. Without ``glob``
    the whole archive is listed from the root and read; with ``glob`` (say
    ``locationid=*/year=2024/month=11``) only the matching folders are listed and opened.

    Folder values are taken from the file paths on the executors: Spark's own partition
    discovery takes time with the square of the number of folders. It would also list each
    folder in a task of its own, which takes far longer to start than to list, so a few tasks
    per core share them, unless the session asks for fewer.
    """
    tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(_LISTING_TASKS)) > tasks:
        spark.conf.set(_LISTING_TASKS, tasks)
    in_files = T.StructType([f for f in schema if f.name not in folders])
    path = root if glob is None else f"{root.rstrip('/')}/{glob}"
    rows = spark.read.schema(in_files).option("recursiveFileLookup", True).csv(
        path, header=True, multiLine=False, **_CSV_QUOTING)
    return rows.select("*", *[_folder_value(schema[name]) for name in folders])


def scan_json_array(
    spark: SparkSession, path: str, schema: T.StructType = LOCATION_SCHEMA
) -> DataFrame:
    """A JSON array of nested records spanning many lines, one row per element."""
    return spark.read.schema(schema).json(path, multiLine=True)


def cache_table(df: DataFrame) -> DataFrame:
    """Keep a scan in executor memory for several queries, materialised once now."""
    df = df.cache()
    df.count()
    return df
