"""Scalar column functions: pattern extraction, stripping and lenient number parsing.

All are native Column expressions, so they run inside whole-stage code generation and
never leave the JVM. ANSI mode is assumed on: every cast of untrusted text is a
``try_cast`` guarded by a full-match pattern, so junk becomes null instead of raising.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with '.' as the decimal mark: sign, digits, optional fraction,
# optional exponent. 'NaN', 'Infinity', '1,5' and empty text do not match.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A number written with ',' as the decimal mark: sign, digits, optionally one comma and digits.
COMMA_NUMBER = r"^[+-]?[0-9]+(,[0-9]+)?$"

# ISO-8601 instant with seconds, optional fraction and a 'Z' or +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"

FEET_TO_METRES = Decimal("0.3048")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Whitespace stripped at both ends (tabs and line breaks too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strip_leading(c: Column | str, chars: str) -> Column:
    """Leading run of any of ``chars`` removed."""
    cls = "".join("\\" + ch for ch in chars)
    return F.regexp_replace(_col(c), f"^[{cls}]+", "")


def regex_find_all(c: Column | str, pattern: str, group: int = 0) -> Column:
    """All non-overlapping matches of ``pattern`` (group ``group``) as an array."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), group)


def regex_find_int(c: Column | str, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` as an int; null when there is no match."""
    return F.regexp_extract(_col(c), pattern, group).try_cast("int")


def cast_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else null ('-999' stays -999)."""
    t = strip_text(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_decimal_comma(c: Column | str) -> Column:
    """Text such as '46,6' to 46.6; anything else, and null, to null."""
    t = strip_text(c)
    return F.when(t.rlike(COMMA_NUMBER), F.replace(t, F.lit(","), F.lit(".")).try_cast("double"))


def parse_whole_number(c: Column | str) -> Column:
    """Text that is a whole decimal number (digits, optional sign) to bigint, else null."""
    t = _col(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def parse_lat_lon(c: Column | str) -> Column:
    """'lat,lon' to a struct of two doubles; null unless both parts are plain numbers
    with the latitude in [-90, 90] and the longitude in [-180, 180]."""
    parts = F.split(strip_text(c), ",")
    lat_txt = F.try_element_at(parts, F.lit(1))
    lon_txt = F.try_element_at(parts, F.lit(2))
    lat = lat_txt.try_cast("double")
    lon = lon_txt.try_cast("double")
    ok = (
        (F.size(parts) == 2)
        & lat_txt.rlike(PLAIN_NUMBER)
        & lon_txt.rlike(PLAIN_NUMBER)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )
    return F.when(ok, F.struct(lat.alias("latitude"), lon.alias("longitude")))


def feet_to_meters(c: Column | str) -> Column:
    """Feet times 0.3048, rounded half up to two decimals, computed in exact decimals."""
    exact = _col(c).cast("decimal(20,0)") * F.lit(FEET_TO_METRES)
    return F.round(exact, 2).cast("double")


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole as a double; null when whole is 0 or null."""
    return F.lit(100.0) * F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def iso_to_timestamp(c: Column | str) -> Column:
    """ISO-8601 text with an offset to its instant; null for any other text."""
    t = _col(c)
    return F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))


def iso_to_hour(c: Column | str) -> Column:
    """ISO-8601 text with an offset, truncated to the hour in the session zone (UTC)."""
    return F.date_trunc("hour", iso_to_timestamp(c))
