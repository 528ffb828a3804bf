"""What the daily jobs leave behind besides their tables: reports, counts and field history."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from incidentlens.sources.feed_reader import LANDED_SCHEMA, FeedReader, read_feed_days

STORE_SCHEMA = "report_number string, seq bigint, record map<string,string>"
DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def _landed(spark, rows):
    # Invented feed records: (seq, day, record).
    landed = dt.datetime(2025, 3, 9)
    return spark.createDataFrame([(seq, landed, day, 0, json.dumps(record)) for seq, day, record in rows], LANDED_SCHEMA)


def _record(key, **fields):
    return {"report_number": key, "report_date_time": "2025-03-02T10:00:00.000", "offense_date": "2025-03-01T08:00:00.000",
            "nibrs_crime_against_category": "PROPERTY", "offense_sub_category": "THEFT", **fields}


def test_long_day_ranges_get_separate_numbers_and_missing_pages_fail(spark, tmp_path):
    reader = FeedReader({"url": "file:///none", "start": "2020-01-01", "end": "2025-12-31", "run_id": "3"})
    days = reader.partitions()
    assert len(days) == 2192
    assert all(a.first + a.most <= b.first for a, b in zip(days, days[1:]))
    assert days[-1].first + days[-1].most <= 4 * 10**9
    missing = read_feed_days(spark, f"file://{tmp_path}/missing", dt.date(2025, 1, 1), dt.date(2025, 1, 1))
    with pytest.raises(Exception, match="no folder of saved pages"):
        missing.collect()
