"""The landed feed: raw JSON bodies turned into keyed field maps.

Each landed row is one record a daily fetch returned. A body becomes a
``MAP<STRING, STRING>`` so that an absent field (no entry) stays distinct from
an explicit JSON null (an entry with a null value), which the merge needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_TYPE = "map<string,string>"
KEY_FIELD = "report_number"
PAGE_SIZE = 1000
DEFAULT_START = dt.date(2025, 1, 1)


# JSON's insignificant white space.
JSON_SPACE = " \t\r\n"


def parsed_body(body: Column) -> Column:
    """The body as a field map, or null unless it is one complete JSON object.

    ``from_json`` stops after the first value, so the body is parsed as the only
    element of an array: text after the object breaks the array, and a second
    object makes it longer.
    """
    trimmed = F.btrim(body, F.lit(JSON_SPACE))
    whole = F.startswith(trimmed, F.lit("{")) & F.endswith(trimmed, F.lit("}"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    records = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{RECORD_TYPE}>", strict)
    return F.when(whole, F.get(F.filter(F.array(records), lambda r: F.size(r) == 1), F.lit(0))[0])


def _in_range(page_day: Column, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (page_day >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (page_day <= F.lit(end).cast("date"))
    return cond


def with_parsed(feed: DataFrame) -> DataFrame:
    """Landed rows with ``record`` (map or null) and the key text.

    The body is parsed inside a one-element ``explode``. Catalyst does not
    push filters on a generator's output below it, so each body is parsed
    exactly once even though later filters and projections all read the map.
    """
    return (
        feed.select("*", F.explode(F.array(parsed_body(F.col("body")))).alias("record"))
        .withColumn("report_number", F.try_element_at(F.col("record"), F.lit(KEY_FIELD)))
    )


def feed_records(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Mergeable records of the days ``start``..``end`` (both included; None = open).

    Keeps rows whose body is a JSON object with a non-null ``report_number``.
    Copies that landed twice share a ``seq`` and are identical, so the merge
    needs no de-duplication; :func:`feed_scan` removes them for display.
    The day range is a plain column predicate and reaches the Parquet scan.
    """
    rows = feed.where(_in_range(F.col("page_day"), start, end))
    return (
        with_parsed(rows)
        .where(F.col("record").isNotNull() & F.col("report_number").isNotNull())
        .select("seq", "page_day", "report_number", "record")
    )


def feed_scan(feed: DataFrame, start=DEFAULT_START, end=None) -> DataFrame:
    """One row per distinct ``seq`` of mergeable records in the day range.

    Rows that share a ``seq`` are copies, so they are dropped as landed: a body takes half the room of its field map.
    """
    landed = feed.where(_in_range(F.col("page_day"), start, end)).select("seq", "page_day", "body")
    return feed_records(landed.dropDuplicates(["seq"]))


def skipped_feed_records(feed: DataFrame) -> DataFrame:
    """Landed rows the merge cannot use, one per ``seq``, with the reason.

    ``unparseable``: the body is not one complete JSON object; ``no_key``: the
    key field is absent or JSON null.
    """
    reason = (
        F.when(F.col("record").isNull(), F.lit("unparseable"))
        .when(F.col("report_number").isNull(), F.lit("no_key"))
    )
    return (
        with_parsed(feed)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("seq", "page_day", "fetched_at", "reason", "body")
        .dropDuplicates(["seq"])
    )
