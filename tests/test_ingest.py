"""Incremental ingestion: cursor, stats, nothing-due runs, lookback and backfill laws."""

from __future__ import annotations

import datetime as dt
from incidentlens.plans import catalog

TODAY = dt.date(2026, 1, 31)
STORE_SCHEMA = "report_number string, seq bigint, record map<string,string>"


def _keys(df):
    return {r.report_number: (r.seq, dict(r.record)) for r in df.collect()}


def test_stats_by_day_sum_to_the_run_total(spark, small_dir):
    total = catalog.ingest_stats(spark, small_dir).first()
    days = catalog.ingest_stats_by_day(spark, small_dir).collect()
    assert sum(d.new_records for d in days) == total.new_records
    assert days and min(d.page_day for d in days) == total.start_date and max(d.page_day for d in days) == TODAY
    assert all(d.requests == d.fetched_records // 1000 + 1 for d in days)


def test_missed_records_precede_the_cursor(spark, small_dir):
    cursor = catalog.ingest_cursor(spark, small_dir).first().cursor_date
    missed = catalog.missed_late_records(spark, small_dir).collect()
    assert missed and all(r.page_day < cursor for r in missed)
    assert len({r.seq for r in missed}) == len(missed)


def test_hot_key_lookup_matches_plain_join(spark):
    from incidentlens.operators.skew import key_flag, lookup_by_key

    rows = spark.createDataFrame([("HOT", i) for i in range(50)] + [("a", 100), ("b", 101)], "k string, v int")
    keys = key_flag(spark.createDataFrame([("HOT",), ("a",)], "k string"), "k", "known")
    got = sorted((r.k, r.v, r.known) for r in lookup_by_key(rows, keys, "k", hot_rows=10).collect())
    want = sorted((r.k, r.v, r.known) for r in rows.join(keys, "k", "left").collect())
    assert got == want
