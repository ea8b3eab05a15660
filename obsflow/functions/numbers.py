"""Strict decimal parsing, six-decimal rounding and EWKB points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal float: optional sign, digits with optional fraction (or a point
# and digits), optional exponent.  No padding, suffixes or hexadecimal.
DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
# The spelled-out special values, compared without regard to case.
SPECIAL = r"^(?i)(?:[+-]?inf(?:inity)?|nan)\z"


def parse_double(raw: Column) -> Column:
    """Struct ``(ok, value)``: the nearest double, or ok false.

    Decimal text that overflows a double (``1e999``) is not a number;
    ``inf``/``infinity`` (signed) and ``nan`` are, in any case.
    """
    decimal = raw.rlike(DECIMAL)
    special = raw.rlike(SPECIAL)
    v = raw.try_cast("double")
    finite_ok = decimal & v.isNotNull() & ~F.abs(v).eqNullSafe(F.lit(float("inf")))
    ok = F.coalesce(finite_ok | special, F.lit(False))
    return F.struct(ok.alias("ok"), F.when(ok, v).alias("value"))


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def six_decimals(x: Column) -> Column:
    """Round a double to six decimals as C's ``%f`` prints it, read back.

    ``format_number`` rounds the exact binary value half-even, as ``%f``
    does; grouping commas are removed before casting back.  ``-0.0000001``
    gives ``-0.0``.  Infinite and NaN inputs give null.
    """
    text = F.regexp_replace(F.format_number(x, 6), ",", "")
    return F.when(is_finite(x), text.cast("double"))


def ewkb_point(lon: Column, lat: Column) -> Column:
    """25-byte big-endian EWKB of a WGS84 point (SRID 4326).

    Byte order flag 0x00, type 0x20000001 (point with SRID), SRID 4326
    (0x000010E6), then the raw IEEE bits of longitude and latitude.
    """
    def bits(x: Column) -> Column:
        raw = F.call_function("java_method", F.lit("java.lang.Double"),
                              F.lit("doubleToRawLongBits"), x.cast("double"))
        return F.lpad(F.hex(raw.cast("long")), 16, "0")
    return F.unhex(F.concat(F.lit("0020000001000010E6"), bits(lon), bits(lat)))
