"""Strict RFC 3339 instants and the whole-second keys derived from them.

The arithmetic works on epoch microseconds and calendar days, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS, optional 1-9 fraction digits, then Z or +HH:MM / -HH:MM.
RFC3339 = (r"^(\d{4}-\d{2}-\d{2})T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)"
           r"(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})\z")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_rfc3339(raw: Column) -> Column:
    """Struct ``(ok, time, second_key, second_micros)`` for a raw time field.

    ``time`` is the instant rounded half up to the microsecond.
    ``second_key`` is the written local date and time cut to the second,
    followed by the written offset (``Z`` spelled ``+00:00``); rows of one
    file whose keys are equal count as duplicates.  ``second_micros`` is the
    instant cut down to the whole second before any rounding, in epoch
    microseconds.  All fields are null when the text is not a valid instant.
    """
    # Once the shape matches, every part sits at a fixed position except the
    # fraction, which lies between character 20 and the offset.  A text that is
    # no instant has no ``local``, which makes all that follows from it null.
    zulu = raw.endswith("Z")
    second = F.substring(raw, 1, 19)
    local = F.unix_micros(F.when(raw.rlike(RFC3339), F.concat(second, F.lit("Z"))).try_cast("timestamp"))
    off_s = (F.substring(raw, -5, 2).try_cast("long") * 3600 + F.substring(raw, -2, 2).try_cast("long") * 60) \
        * F.when(F.substring(raw, -6, 1) == "-", -1).otherwise(1)
    second_us = local - F.when(zulu, F.lit(0).cast("long")).otherwise(off_s * MICROS_PER_SECOND)
    frac = F.substr(raw, F.lit(20), F.length(raw) - 19 - F.when(zulu, 1).otherwise(6)).try_cast("decimal(9,9)")
    frac_us = F.when(F.substring(raw, 20, 1) == ".", F.round(frac * MICROS_PER_SECOND).cast("long")).otherwise(0)
    return F.struct(
        local.isNotNull().alias("ok"),
        F.timestamp_micros(second_us + frac_us).alias("time"),
        F.when(local.isNotNull(), F.concat(second, F.when(zulu, "+00:00").otherwise(F.substring(raw, -6, 6))))
        .alias("second_key"),
        second_us.alias("second_micros"),
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_second(ts: Column) -> Column:
    """The instant cut down to the whole UTC second."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND)))


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffffZ`` in UTC, independent of the session zone."""
    us = F.unix_micros(ts)
    day_us = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((us - day_us) / F.lit(MICROS_PER_DAY)).cast("int"))
    secs = F.floor(day_us / F.lit(MICROS_PER_SECOND))
    return F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit("T"),
        F.lpad(F.floor(secs / 3600).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0"), F.lit("."),
        F.lpad(F.pmod(day_us, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"), F.lit("Z"),
    )
