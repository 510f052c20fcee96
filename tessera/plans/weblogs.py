"""Web-log jobs over the ``access_log`` lines and the ``ip_geo`` lookup table, with DuckDB SQL
stating the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import weblogs as ops
from tessera.session import configure, read_table
from tessera.sources.files import scan_text

PARSED_COLUMNS = [
    "client_ip", "ts", "method", "path", "protocol", "status", "bytes", "referrer", "user_agent",
]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "access_log").select("value")


def top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_top_domains(_lines(spark, tables_dir))


def top_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_top_extensions(_lines(spark, tables_dir))


def status_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_status_by_hour(_lines(spark, tables_dir))


def top_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_top_platforms(_lines(spark, tables_dir))


def bot_share_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_bot_share_by_name(_lines(spark, tables_dir))


def bot_share_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_bot_share_by_volume(_lines(spark, tables_dir))


def bot_share_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_bot_share_compare(_lines(spark, tables_dir))


def distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_distinct_ips(_lines(spark, tables_dir))


def heavy_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_heavy_clients(_lines(spark, tables_dir))


def geolocate(spark: SparkSession, tables_dir: str) -> DataFrame:
    geo = read_table(spark, tables_dir, "ip_geo")
    return ops.log_geolocate(_lines(spark, tables_dir), geo)


def status_by_utc_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_status_by_utc_hour(_lines(spark, tables_dir))


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each client, with their length, traffic, first and last path."""
    return ops.log_visits(_lines(spark, tables_dir))


def retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients that come back, by the day they were first seen and the days since."""
    return ops.log_retention(_lines(spark, tables_dir))


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests of the well-formed lines of the ``access_log`` table."""
    parsed, _ = ops.log_parse_requests(_lines(spark, tables_dir))
    return parsed


def parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of every line of the ``access_log`` table that the request parser rejects:
    lines of another shape, empty or null lines, and lines whose time, status or byte
    count does not parse. Kept so that malformed input is counted and inspected instead
    of vanishing from the request tables."""
    _, quarantine = ops.log_parse_requests(_lines(spark, tables_dir))
    return quarantine


def parse_requests_job(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Read a text log, write its typed requests and its quarantined raw lines, and return
    the written requests.

    Both outputs come from one write: every line is tagged ``parsed`` or ``quarantine`` and
    the tag is the partition folder, so ``out_dir/kind=parsed`` holds
    the requests and ``out_dir/kind=quarantine`` the raw text of every other line.
    """
    configure(spark)
    lines = scan_text(spark, log_path)
    parsed, quarantine = ops.log_parse_requests(lines)
    tagged = parsed.withColumn("raw_line", F.lit(None).cast("string")).withColumn(
        "kind", F.lit("parsed")
    ).unionByName(
        quarantine.withColumn("kind", F.lit("quarantine")), allowMissingColumns=True
    )
    tagged.write.mode("errorifexists").partitionBy("kind").parquet(out_dir)
    return spark.read.parquet(f"{out_dir}/kind=parsed").select(*PARSED_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw malformed lines written by :func:`parse_requests_job`."""
    return spark.read.parquet(f"{out_dir}/kind=quarantine").select("raw_line")


CLIENT_SQL = """CASE WHEN strpos(value, ' ') > 0 AND len(string_split(split_part(value, ' ', 1), '.')) = 4
  AND len([p for p in string_split(split_part(value, ' ', 1), '.')
           if CAST(TRY_CAST(p AS UTINYINT) AS VARCHAR) = p]) = 4
  THEN split_part(value, ' ', 1) END"""

CLIENT_REQUESTS_SQL = f"""
SELECT ip, count(*) AS requests
FROM (SELECT {CLIENT_SQL} AS ip FROM access_log) WHERE ip IS NOT NULL GROUP BY ip
"""

DISTINCT_IPS_SQL = CLIENT_REQUESTS_SQL

HEAVY_CLIENTS_SQL = f"SELECT * FROM ({CLIENT_REQUESTS_SQL}) WHERE requests > 100"

TOP_DOMAINS_SQL = r"""
WITH hosts AS (
  SELECT regexp_extract(unnest(string_split(
    regexp_replace(value, '(https?)://', '\1:' || chr(1), 'g'), chr(1))[2:]), '^[^/:?#\s"]*') AS host
  FROM access_log WHERE strpos(value, 'halcyon-shop.example') = 0
)
SELECT CASE WHEN strpos(host, '.') > 0 THEN regexp_extract(host, '[^.]*\.[^.]*$', 0) ELSE host END AS domain,
       count(*) AS count
FROM hosts GROUP BY 1 ORDER BY count DESC, domain LIMIT 10
"""

TOP_EXTENSIONS_SQL = r"""
WITH found AS (
  SELECT unnest(regexp_extract_all(replace(value, '.', '..'),
         '\.(gif|jpeg|jpg|pdf|png|tiff|tif|psd|eps|bmp)(?:[^\pL\pN_]|$)', 1)) AS extension
  FROM access_log
)
SELECT extension, count(*) AS count FROM found GROUP BY 1 ORDER BY count DESC, extension LIMIT 10
"""

STATUS_BY_HOUR_SQL = rf"""
WITH f AS (
  SELECT TRY_CAST(regexp_extract(value, '{ops.DAY_PATTERN}', 1) AS INTEGER) AS day,
         TRY_CAST(regexp_extract(value, '{ops.HOUR_PATTERN}', 1) AS INTEGER) AS hour,
         TRY_CAST(regexp_extract(value, '{ops.STATUS_PATTERN}', 1) AS INTEGER) AS status
  FROM access_log
)
SELECT day, hour, status, count(*) AS count FROM f
WHERE day IS NOT NULL AND hour IS NOT NULL AND status IS NOT NULL
GROUP BY day, hour, status
"""

TOP_PLATFORMS_SQL = r"""
WITH part AS (SELECT unnest(string_split(value, ')')[:-2]) AS p FROM access_log),
raw AS (SELECT regexp_replace(substr(p, strpos(p, '(') + 1), '[^0-9]+$', '') AS f FROM part WHERE strpos(p, '(') > 0),
frag AS (SELECT regexp_replace(f, '^/+', '') AS platform FROM raw WHERE f <> ''),
top AS (SELECT platform, count(*) AS count FROM frag GROUP BY 1 ORDER BY count DESC, platform LIMIT 10)
SELECT platform, count, 100.0 * count / sum(count) OVER () AS share_pct FROM top
"""

_NAMES_SQL = " OR ".join(f"strpos(value, '{n}') > 0" for n in ops.CRAWLER_NAMES)

BOT_SHARE_BY_NAME_SQL = f"""
SELECT count(*) FILTER (WHERE {_NAMES_SQL}) AS bot_lines, count(*) AS total_lines,
       100.0 * count(*) FILTER (WHERE {_NAMES_SQL}) / NULLIF(count(*), 0) AS bot_share_pct
FROM access_log
"""

BOT_SHARE_BY_VOLUME_SQL = f"""
WITH per AS (SELECT {CLIENT_SQL} AS ip, count(*) AS n FROM access_log GROUP BY 1),
t AS (
  SELECT count(*) FILTER (WHERE ip IS NOT NULL AND n > 100) AS heavy_clients,
         coalesce(sum(n) FILTER (WHERE ip IS NOT NULL AND n > 100), 0) AS heavy_lines,
         coalesce(sum(n), 0) AS total_lines
  FROM per
)
SELECT heavy_clients, CAST(heavy_lines AS BIGINT) AS heavy_lines, CAST(total_lines AS BIGINT) AS total_lines,
       100.0 * heavy_lines / NULLIF(total_lines, 0) AS share_pct
FROM t
"""

BOT_SHARE_COMPARE_SQL = f"""
WITH per AS (
  SELECT {CLIENT_SQL} AS ip, count(*) AS n, count(*) FILTER (WHERE {_NAMES_SQL}) AS named
  FROM access_log GROUP BY 1
),
t AS (
  SELECT coalesce(sum(n), 0) AS total_lines, coalesce(sum(named), 0) AS name_lines,
         coalesce(sum(n) FILTER (WHERE ip IS NOT NULL AND n > 100), 0) AS volume_lines,
         coalesce(sum(named) FILTER (WHERE ip IS NOT NULL AND n > 100), 0) AS both_lines
  FROM per
)
SELECT CAST(total_lines AS BIGINT) AS total_lines, CAST(name_lines AS BIGINT) AS name_lines,
       CAST(volume_lines AS BIGINT) AS volume_lines, CAST(both_lines AS BIGINT) AS both_lines,
       100.0 * name_lines / NULLIF(total_lines, 0) AS name_share_pct,
       100.0 * volume_lines / NULLIF(total_lines, 0) AS volume_share_pct
FROM t
"""

_PLAIN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

GEOLOCATE_SQL = rf"""
WITH g AS (
  SELECT ip, string_split(regexp_replace(loc, '^\s+|\s+$', '', 'g'), ',') AS parts FROM ip_geo
),
ok AS (
  SELECT ip, CAST(parts[1] AS DOUBLE) AS latitude, CAST(parts[2] AS DOUBLE) AS longitude
  FROM g
  WHERE len(parts) = 2 AND regexp_full_match(parts[1], '{_PLAIN}') AND regexp_full_match(parts[2], '{_PLAIN}')
),
r AS (SELECT * FROM ok WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT c.ip, r.latitude, r.longitude, c.requests
FROM ({CLIENT_REQUESTS_SQL}) c JOIN r ON c.ip = r.ip
"""

# DuckDB matches without backtracking and has no possessive loops.
_ENTRY = ops.COMBINED_ENTRY.replace("*+", "*")

PARSE_REQUESTS_SQL = rf"""
WITH m AS (
  SELECT regexp_extract(value, '{_ENTRY}',
         ['client_ip', 'ts', 'method', 'path', 'protocol', 'status', 'bytes', 'referrer', 'user_agent']) AS g
  FROM access_log WHERE regexp_full_match(value, '{_ENTRY}')
),
t AS (
  SELECT g.client_ip, try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') AS ts, g.method, g.path, g.protocol,
         TRY_CAST(g.status AS INTEGER) AS status,
         CASE WHEN g.bytes = '-' THEN NULL ELSE TRY_CAST(g.bytes AS BIGINT) END AS bytes,
         CASE WHEN g.referrer = '-' THEN NULL ELSE g.referrer END AS referrer, g.user_agent,
         g.bytes AS raw_bytes
  FROM m
)
SELECT client_ip, ts, method, path, protocol, status, bytes, referrer, user_agent FROM t
WHERE ts IS NOT NULL AND status IS NOT NULL AND (raw_bytes = '-' OR bytes IS NOT NULL)
"""

PARSE_QUARANTINE_SQL = rf"""
WITH m AS (
  SELECT value, regexp_full_match(value, '{_ENTRY}') AS shape,
         regexp_extract(value, '{_ENTRY}',
         ['client_ip', 'ts', 'method', 'path', 'protocol', 'status', 'bytes', 'referrer', 'user_agent']) AS g
  FROM access_log
)
SELECT value AS raw_line FROM m
WHERE NOT coalesce(
  shape
  AND try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
  AND TRY_CAST(g.status AS INTEGER) IS NOT NULL
  AND (g.bytes = '-' OR TRY_CAST(g.bytes AS BIGINT) IS NOT NULL),
  false)
"""

STATUS_BY_UTC_HOUR_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, status, count(*) AS count
FROM ({PARSE_REQUESTS_SQL}) GROUP BY 1, 2
"""

VISITS_SQL = f"""
WITH r AS (SELECT client_ip, ts, path, coalesce(bytes, 0) AS bytes FROM ({PARSE_REQUESTS_SQL})),
s AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY client_ip ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM r
),
v AS (SELECT *, sum(starts) OVER (PARTITION BY client_ip ORDER BY ts, starts DESC ROWS UNBOUNDED PRECEDING) AS visit FROM s),
e AS (
  SELECT *, first_value(path) OVER (PARTITION BY client_ip, visit ORDER BY ts, path) AS entry_path,
         first_value(path) OVER (PARTITION BY client_ip, visit ORDER BY ts DESC, path) AS exit_path
  FROM v
)
SELECT client_ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS bytes, min(entry_path) AS entry_path, min(exit_path) AS exit_path
FROM e GROUP BY client_ip, visit
"""

RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT client_ip, CAST(ts AS DATE) AS day FROM ({PARSE_REQUESTS_SQL})),
f AS (SELECT day, min(day) OVER (PARTITION BY client_ip) AS first_day FROM d),
c AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS clients FROM f GROUP BY 1, 2)
SELECT *, 100.0 * clients / max(CASE WHEN days_later = 0 THEN clients END) OVER (PARTITION BY first_day) AS share_pct FROM c
"""
