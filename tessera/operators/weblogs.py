"""Web-log analytics over raw combined-format access-log lines (one ``value`` column).

Every pattern is a native regular-expression expression, so a line is parsed inside
generated code and the counts use partial (map-side) aggregation. Addresses that send a
large share of all lines only ever reach the shuffle as one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import parse_lat_lon, percent_of, regex_find_all, strip_leading

# Four numbers joined by dots, anywhere in a line (addresses, but also version numbers).
ANY_QUAD_PATTERN = r"[0-9]+(?:\.[0-9]+){3}"

# Every 'http://' or 'https://' starts a URL. Its host is only looked at, not consumed, as
# another URL may start inside it.
URL_HOST_PATTERN = r"""https?://(?=([^/:?#\s"]*))"""

# Graphic-file extensions, written after a dot and not followed by a word character.
GRAPHIC_EXTENSIONS = ["gif", "jpeg", "jpg", "pdf", "png", "tiff", "tif", "psd", "eps", "bmp"]

# Crawler names, matched as case-sensitive substrings anywhere in the line.
CRAWLER_NAMES = [
    "Googlebot", "OkHttp library", "Headless Chrome", "Python HTTP library", "cURL", "Nessus",
    "Facebook", "Bingbot", "AhrefsBot", "SemrushBot", "Chrome-Lighthouse", "Adbeat",
    "Comscore", "Proximic", "Bytespider", "PetalBot",
]

# Day: digits right after the first '['. Hour: two digits after the first ':' that follows
# it. Status: the integer after the first double-quoted string behind the bracketed time.
DAY_PATTERN = r"^[^\[]*\[([0-9]+)"
HOUR_PATTERN = r"^[^\[]*\[[^:]*:([0-9]{2})"
STATUS_PATTERN = r"""^[^\[]*\[[^\]]*\][^"]*"[^"]*" ([0-9]+)"""

# A whole combined-log entry: address, two tokens, [dd/Mon/yyyy:HH:MM:SS +hhmm],
# "METHOD path protocol", status, bytes or '-', "referrer", "agent". The last two may hold
# a quote only behind a backslash. Their loops are possessive: they never step back, so the
# matcher needs no stack however many escapes a line holds.
COMBINED_ENTRY = (
    r"""^(\S+) \S+ \S+ \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] """
    r""""([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]+) ([0-9]+|-) """
    r""""([^"\\]*+(?:\\.[^"\\]*+)*+)" "([^"\\]*+(?:\\.[^"\\]*+)*+)"\z"""
)
COMBINED_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def is_address(text: Column) -> Column:
    """Whether a text is four numbers from 0 to 255, joined by dots, without leading zeros."""
    parts = F.split(text, "\\.")
    return (F.size(parts) == 4) & F.forall(parts, lambda part: F.coalesce(
        (part.try_cast("int").between(0, 255)) & (part.try_cast("int").cast("string") == part), F.lit(False)
    ))


def client_ip(line: Column | str = "value") -> Column:
    """The address before the first space of a line, or null."""
    line = F.col(line) if isinstance(line, str) else line
    first = F.substring_index(line, " ", 1)
    return F.when(line.contains(" ") & is_address(first), first)


def _domain_of(host: Column) -> Column:
    return F.when(host.contains("."), F.regexp_extract(host, r"[^.]*\.[^.]*$", 0)).otherwise(host)


def _top(counts: DataFrame, key: str, n: int) -> DataFrame:
    return counts.orderBy(F.desc("count"), F.asc(key)).limit(n)


def log_top_domains(lines: DataFrame, exclude: str = "halcyon-shop.example", n: int = 10) -> DataFrame:
    """The ``n`` domains most often linked in lines that do not mention ``exclude``."""
    kept = lines.where(~F.col("value").contains(exclude))
    hosts = kept.select(F.explode(regex_find_all("value", URL_HOST_PATTERN, 1)).alias("host"))
    counts = hosts.groupBy(_domain_of(F.col("host")).alias("domain")).agg(F.count("*").alias("count"))
    return _top(counts, "domain", n)


def log_top_extensions(lines: DataFrame, extensions: list[str] | None = None, n: int = 10) -> DataFrame:
    """The ``n`` most frequent graphic-file extensions written after a dot anywhere in a line."""
    alternatives = "|".join(extensions or GRAPHIC_EXTENSIONS)
    pattern = rf"\.({alternatives})(?![\p{{L}}\p{{N}}_])"
    found = lines.select(F.explode(regex_find_all("value", pattern, 1)).alias("extension"))
    return _top(found.groupBy("extension").agg(F.count("*").alias("count")), "extension", n)


def log_status_by_hour(lines: DataFrame) -> DataFrame:
    """Requests per day of month, hour and response status; lines lacking one are skipped."""
    fields = lines.select(
        F.regexp_extract("value", DAY_PATTERN, 1).try_cast("int").alias("day"),
        F.regexp_extract("value", HOUR_PATTERN, 1).try_cast("int").alias("hour"),
        F.regexp_extract("value", STATUS_PATTERN, 1).try_cast("int").alias("status"),
    )
    complete = fields.where(
        F.col("day").isNotNull() & F.col("hour").isNotNull() & F.col("status").isNotNull()
    )
    return complete.groupBy("day", "hour", "status").agg(F.count("*").alias("count"))


def log_top_platforms(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent user-agent platform fragments with their share of those ``n``.

    A fragment runs from a '(' to the last digit before the next ')'; without one there is
    no fragment."""
    parts = F.split("value", "\\)")
    fragments = lines.select(F.explode(F.slice(parts, F.lit(1), F.size(parts) - 1)).alias("part")).where(
        F.col("part").contains("(")
    ).select(
        F.regexp_replace(F.expr("substr(part, instr(part, '(') + 1)"), "[^0-9]+$", "").alias("raw")
    ).where("raw != ''").select(strip_leading("raw", "/").alias("platform"))
    top = _top(fragments.groupBy("platform").agg(F.count("*").alias("count")), "platform", n)
    total = F.sum("count").over(Window.partitionBy())
    return top.select("platform", "count", percent_of(F.col("count"), total).alias("share_pct"))


def _names_any(line: Column, names: list[str]) -> Column:
    cond = F.lit(False)
    for name in names:
        cond = cond | line.contains(name)
    return cond


def log_bot_share_by_name(lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Share of lines naming a known crawler, in one pass over the lines."""
    is_bot = _names_any(F.col("value"), names or CRAWLER_NAMES)
    totals = lines.agg(
        F.count_if(is_bot).alias("bot_lines"), F.count("*").alias("total_lines")
    )
    return totals.select(
        "bot_lines", "total_lines", percent_of("bot_lines", "total_lines").alias("bot_share_pct")
    )


def client_requests(lines: DataFrame) -> DataFrame:
    """Lines per leading client address; lines without one are ignored."""
    clients = lines.select(client_ip("value").alias("ip")).where(F.col("ip").isNotNull())
    return clients.groupBy("ip").agg(F.count("*").alias("requests"))


def log_heavy_clients(lines: DataFrame, limit: int = 100) -> DataFrame:
    """Client addresses with more than ``limit`` lines."""
    return client_requests(lines).where(F.col("requests") > limit)


def log_bot_share_by_volume(lines: DataFrame, limit: int = 100, anywhere: bool = False) -> DataFrame:
    """Share of lines sent by clients with more than ``limit`` lines.

    Lines are counted per client (null for lines without one) with map-side partial
    counts, then one small aggregate over the per-client counts gives all figures.

    ``anywhere=True`` counts every dotted quad found anywhere in a line instead of the
    leading client, and divides those matches by the number of lines, so version numbers
    count as addresses and the share can pass 100.
    """
    if anywhere:
        total = lines.agg(F.count("*").alias("total_lines"))
        quads = lines.select(F.explode(regex_find_all("value", ANY_QUAD_PATTERN, 0)).alias("ip")).where(
            is_address(F.col("ip"))
        )
        per_quad = quads.groupBy("ip").agg(F.count("*").alias("n")).where(F.col("n") > limit)
        heavy = per_quad.agg(
            F.count("*").alias("heavy_clients"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("heavy_lines"),
        )
        return heavy.select(
            "heavy_clients", "heavy_lines", total.scalar().alias("total_lines"),
        ).select(
            "heavy_clients", "heavy_lines", "total_lines",
            percent_of("heavy_lines", "total_lines").alias("share_pct"),
        )
    per_client = lines.groupBy(client_ip("value").alias("ip")).agg(F.count("*").alias("n"))
    heavy = F.col("ip").isNotNull() & (F.col("n") > limit)
    totals = per_client.agg(
        F.count_if(heavy).alias("heavy_clients"),
        F.coalesce(F.sum(F.when(heavy, F.col("n"))), F.lit(0)).cast("bigint").alias("heavy_lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_lines"),
    )
    return totals.select(
        "heavy_clients", "heavy_lines", "total_lines",
        percent_of("heavy_lines", "total_lines").alias("share_pct"),
    )


def log_bot_share_compare(
    lines: DataFrame, names: list[str] | None = None, limit: int = 100
) -> DataFrame:
    """Crawler-name and traffic-volume estimates of bot traffic side by side, in one pass:
    lines and name lines are counted per client, and every figure is a sum over those."""
    is_bot = _names_any(F.col("value"), names or CRAWLER_NAMES)
    per_client = lines.groupBy(client_ip("value").alias("ip")).agg(
        F.count("*").alias("n"), F.count_if(is_bot).alias("named")
    )
    heavy = F.col("ip").isNotNull() & (F.col("n") > limit)
    totals = per_client.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_lines"),
        F.coalesce(F.sum("named"), F.lit(0)).cast("bigint").alias("name_lines"),
        F.coalesce(F.sum(F.when(heavy, F.col("n"))), F.lit(0)).cast("bigint").alias("volume_lines"),
        F.coalesce(F.sum(F.when(heavy, F.col("named"))), F.lit(0)).cast("bigint").alias("both_lines"),
    )
    return totals.select(
        "total_lines", "name_lines", "volume_lines", "both_lines",
        percent_of("name_lines", "total_lines").alias("name_share_pct"),
        percent_of("volume_lines", "total_lines").alias("volume_share_pct"),
    )


def log_distinct_ips(lines: DataFrame) -> DataFrame:
    """Distinct client addresses with their request counts."""
    return client_requests(lines)


def log_geolocate(lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Latitude and longitude of each client address that a lookup row resolves.

    The lookup table stands in for a location service: one equi-join on the address text
    replaces one remote call per address. Unresolvable answers are dropped before the join.
    """
    resolved = geo.select("ip", parse_lat_lon("loc").alias("pos")).where(F.col("pos").isNotNull())
    joined = client_requests(lines).join(resolved, on="ip", how="inner")
    return joined.select(
        "ip",
        F.col("pos.latitude").alias("latitude"),
        F.col("pos.longitude").alias("longitude"),
        "requests",
    )


# Separator for packing the nine captured fields of a well-formed line into one string.
_FIELD_SEP = "\u0001"


def log_parse_requests(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed requests and a quarantine of malformed raw lines.

    Returns ``(parsed, quarantine)``; each input line lands in exactly one of them. A line
    is matched twice: once to test its shape, once by a replace that packs its nine fields
    into one separated string, which is then split. A line whose text holds the separator
    itself falls back to extracting each field on its own.
    """
    packed = F.split(
        F.regexp_replace("value", COMBINED_ENTRY, _FIELD_SEP.join(f"${i}" for i in range(1, 10))),
        _FIELD_SEP,
    )
    fields = lines.select("value", F.col("value").rlike(COMBINED_ENTRY).alias("_shape"), packed.alias("_p"))

    def field(i: int) -> Column:
        return F.when(F.size("_p") == 9, F.element_at("_p", i)).otherwise(
            F.regexp_extract("value", COMBINED_ENTRY, i)
        )

    # The one-row inline is a barrier: filters on the parsed fields stay above it instead of
    # being pushed below and re-running the packing match once per field they read.
    record = F.struct(
        F.col("value").alias("value"),
        field(1).alias("client_ip"),
        F.try_to_timestamp(field(2), F.lit(COMBINED_TIME_FORMAT)).alias("ts"),
        field(3).alias("method"),
        field(4).alias("path"),
        field(5).alias("protocol"),
        field(6).try_cast("int").alias("status"),
        field(7).alias("_bytes"),
        field(8).alias("_referrer"),
        field(9).alias("user_agent"),
    )
    candidates = fields.where(F.col("_shape")).select(F.inline(F.array(record)))
    ok = (
        F.col("ts").isNotNull()
        & F.col("status").isNotNull()
        & ((F.col("_bytes") == "-") | F.col("_bytes").try_cast("bigint").isNotNull())
    )
    flagged = candidates.withColumn("_ok", ok)
    parsed = flagged.where("_ok").select(
        "client_ip",
        "ts",
        "method",
        "path",
        "protocol",
        "status",
        F.when(F.col("_bytes") != "-", F.col("_bytes").try_cast("bigint")).alias("bytes"),
        F.when(F.col("_referrer") != "-", F.col("_referrer")).alias("referrer"),
        "user_agent",
    )
    misshapen = fields.where(~F.coalesce(F.col("_shape"), F.lit(False))).select("value")
    unparsable = flagged.where(~F.col("_ok")).select("value")
    quarantine = misshapen.unionByName(unparsable).select(F.col("value").alias("raw_line"))
    return parsed, quarantine


def log_status_by_utc_hour(lines: DataFrame) -> DataFrame:
    """Requests per UTC hour and response status over the well-formed lines: the written
    time minus its zone, truncated to the hour, so months and zones never merge."""
    parsed, _ = log_parse_requests(lines)
    return parsed.groupBy(F.date_trunc("hour", "ts").alias("hour"), "status").agg(
        F.count("*").alias("count")
    )


def log_visits(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client over the well-formed lines: a request more than
    ``gap_minutes`` after the client's previous one starts a new visit.

    Requests of one block of that length always belong together. They are summed up before
    the shuffle, so the busiest client brings a few dozen rows a day to the task that puts
    its blocks in order. Among requests at the same moment the smallest path counts as the
    first and as the last.
    """
    parsed, _ = log_parse_requests(lines)
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("ts")
    blocks = parsed.groupBy("client_ip", F.floor(at / gap).alias("block")).agg(
        F.count("*").alias("requests"),
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"),
        F.min(F.struct("ts", "path")).alias("entry"),
        F.min(F.struct((-at).alias("back"), "path", "ts")).alias("exit"),
    )
    in_order = Window.partitionBy("client_ip").orderBy("block")
    since_last = F.unix_micros("entry.ts") + F.lag("exit.back").over(in_order)
    visits = blocks.withColumn("starts", F.coalesce(since_last > gap, F.lit(True)).cast("int")).withColumn(
        "visit", F.sum("starts").over(in_order)
    )
    return visits.groupBy("client_ip", "visit").agg(
        F.min("entry").alias("entry"), F.min("exit").alias("exit"),
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
    ).select(
        "client_ip", F.col("entry.ts").alias("visit_start"), F.col("exit.ts").alias("visit_end"),
        "requests", "bytes", F.col("entry.path").alias("entry_path"), F.col("exit.path").alias("exit_path"),
    )


def log_retention(lines: DataFrame) -> DataFrame:
    """How many of the clients first seen on a day come back on each later day, in UTC days.

    A client is reduced to its set of days in one shuffle; that set is no longer than the
    calendar, however many requests a crawler sends."""
    requests, _ = log_parse_requests(lines)
    days = requests.groupBy("client_ip").agg(F.collect_set(F.to_date("ts")).alias("days"))
    seen = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counted = seen.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(
        F.count("*").alias("clients"))
    whole = F.max("clients").over(Window.partitionBy("first_day"))  # on the first day all are there
    return counted.withColumn("share_pct", 100 * F.col("clients") / whole)
