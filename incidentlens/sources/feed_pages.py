"""Saved answers of the paged feed, read the way a fetch asks for them.

A fetch asks for a day's records at offset 0, then one page further, and stops
at the first empty answer. Pages behind that are never read, whatever they hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.sources.feed import KEY_FIELD, PAGE_SIZE, RECORD_TYPE

EMPTY_ANSWER = r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"


def requested_pages(pages: DataFrame, start: dt.date, end: dt.date, page_size: int = PAGE_SIZE) -> DataFrame:
    """The non-empty answers that a fetch of the days ``start``..``end`` reads.

    The highest ``page_id`` answers a request that was saved several times.
    Only page numbers are shuffled to find where each day ends, not answers.
    """
    offset = F.col("request_offset")
    asked = pages.where(F.col("request_day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
                        & (offset >= 0) & (offset % page_size == 0))
    answers = asked.groupBy("request_day", "request_offset").agg(
        F.max("page_id").alias("page_id"), F.max_by(F.col("response").rlike(EMPTY_ANSWER), "page_id").alias("empty"),
    )
    nth = F.row_number().over(Window.partitionBy("request_day").orderBy("request_offset"))
    read = answers.where(~F.col("empty")).withColumn("nth", nth).where(offset == (F.col("nth") - 1) * page_size)
    return asked.join(read.select("page_id"), "page_id", "left_semi")


def page_records(pages: DataFrame, start: dt.date, end: dt.date, last_seq: int = 0,
                 page_size: int = PAGE_SIZE) -> DataFrame:
    """seq, page_day, report_number and record of every keyed record that a fetch of the days reads.

    ``seq`` lies above ``last_seq`` and grows by day, page and position; it
    leaves room for a million pages a day and a million records a page. An
    answer that is not one JSON array of objects fails the query.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # As in a landed body, text behind the array breaks or lengthens the outer one.
    answers = F.from_json(F.concat(F.lit("["), F.col("response"), F.lit("]")), f"array<array<{RECORD_TYPE}>>", strict)
    parsed = requested_pages(pages, start, end, page_size).select("*", F.explode(F.array(answers)).alias("answers"))
    records = F.get("answers", F.lit(0))
    readable = (F.size("answers") == 1) & records.isNotNull() & ~F.exists(records, lambda r: r.isNull())
    failure = F.raise_error(F.concat(F.lit("page "), F.col("page_id"), F.lit(" is not a JSON array of records")))
    rows = parsed.select("request_day", "request_offset",
                         F.posexplode(F.when(readable, records).otherwise(failure)).alias("position", "record"))
    day, page = F.datediff("request_day", F.lit(start).cast("date")).cast("bigint"), F.floor(F.col("request_offset") / page_size)
    return rows.select(
        (F.lit(last_seq + 1) + day * 2**40 + page * 2**20 + F.col("position")).cast("bigint").alias("seq"),
        F.col("request_day").alias("page_day"), F.try_element_at("record", F.lit(KEY_FIELD)).alias("report_number"), "record",
    ).where(F.col("report_number").isNotNull())
