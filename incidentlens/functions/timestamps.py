"""Timestamp rules for the feed's date-time text.

Every date and time in the feed is wall-clock text with no zone, so parsing
goes to ``TIMESTAMP_NTZ`` and nothing here depends on the session time zone.
A regular expression fixes the accepted shape first, because Spark's cast
alone is lenient (it accepts one-digit months and surrounding spaces); the
cast then rejects impossible calendar dates such as 30 February.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally followed by T or one space and HH:MM, optionally :SS,
# optionally a fraction of up to six digits. \z anchors at the very end, so a
# trailing line break does not slip through.
TIMESTAMP_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?\z"
)

# The published ISO form: date, T, time and an optional 1-3 digit fraction.
# Field ranges are checked, the calendar is not (30 February passes).
ISO_DATETIME_SHAPE = (
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
    r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,3})?\z"
)

# Whole-second text separated by one space, which the repair rewrites.
SPACED_DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

MICROS_PER_DAY = 86_400_000_000


def parse_timestamp(text: Column) -> Column:
    """Text to ``TIMESTAMP_NTZ`` row by row; anything off-shape or impossible is null."""
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def is_iso_datetime(text: Column) -> Column:
    """True when the text already has the published ISO shape."""
    return F.coalesce(text.rlike(ISO_DATETIME_SHAPE), F.lit(False))


def repair_datetime(text: Column) -> Column:
    """Keep ISO text; rewrite a real whole-second ``date time`` as ISO with ``.000``; else null."""
    spaced_ok = text.rlike(SPACED_DATETIME_SHAPE) & text.try_cast("timestamp_ntz").isNotNull()
    return (
        F.when(is_iso_datetime(text), text)
        .when(spaced_ok, F.concat(F.regexp_replace(text, " ", "T"), F.lit(".000")))
    )


def whole_seconds(ts: Column) -> Column:
    """Cut a ``TIMESTAMP_NTZ`` to whole seconds without any zone conversion."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def report_delay_days(offense: Column, report: Column) -> Column:
    """Elapsed time from offense to report in whole days, rounded down (-1 hour is -1)."""
    micros = F.timestamp_diff("MICROSECOND", offense, report)
    # Floor division on integers: subtract the non-negative remainder first.
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a zone-aware ``TIMESTAMP``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
