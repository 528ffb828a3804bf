"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt
from incidentlens.plans import catalog
from incidentlens.sources import feed as feed_source
from incidentlens.sources.tables import read_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_reaches_the_feed_scan(spark, small_dir):
    records = feed_source.feed_records(read_feed(spark, small_dir), dt.date(2025, 10, 21), dt.date(2026, 1, 31))
    scan = [line for line in _plan(records).splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(page_day,2025-10-21)" in scan
    assert "LessThanOrEqual(page_day,2026-01-31)" in scan


def test_store_scan_reads_only_the_record_map_for_typing(spark, small_dir):
    scan = [line for line in _plan(catalog.typed_incidents(spark, small_dir)).splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<record:map<string,string>>" in scan


def test_cleaning_and_dashboard_plans_run_no_python(spark, small_dir):
    for name in ("clean_incidents", "zone_counts", "delay_histogram", "facet_options", "keyed_upsert"):
        plan = _plan(getattr(catalog, name)(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_each_feed_body_is_parsed_once(spark, small_dir):
    plan = _plan(feed_source.feed_records(read_feed(spark, small_dir)))
    assert plan.count("from_json") == 1


def test_offense_ids_are_counted_and_chosen_in_one_pass(spark, small_dir):
    assert "Join" not in catalog.collapsed_offenses(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()


def test_landed_copies_are_dropped_before_bodies_are_parsed(spark, small_dir):
    plan = catalog.feed_scan(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("from_json") < plan.index("Aggregate")
