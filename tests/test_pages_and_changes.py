"""Saved feed pages, zone files, table changes, live counts and run reports."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from incidentlens.operators import changes, spatial
from incidentlens.operators.changes import row_changes
from incidentlens.plans import catalog
from incidentlens.sources.feed import feed_records
from incidentlens.sources.feed_pages import page_records
from incidentlens.streaming import zone_counts

DAY = dt.date(2026, 1, 1)
PAGES = "page_id long, request_day date, request_offset long, response string"


def _page(*names):
    return json.dumps([{"report_number": n} for n in names])


def test_pages_are_read_up_to_the_first_empty_one(spark):
    next_day = DAY + dt.timedelta(days=1)
    pages = spark.createDataFrame([
        (1, DAY, 0, _page("old")), (2, DAY, 0, _page("a", None, "b")),  # the later answer counts
        (3, DAY, 1000, _page("c")), (4, DAY, 2000, " [ ] "), (5, DAY, 3000, "unreadable, but never asked for"),
        (6, next_day, 1000, _page("no first page")),
        (7, next_day + dt.timedelta(days=1), 0, _page("after the range")),
    ], PAGES)
    rows = page_records(pages, DAY, next_day, last_seq=7).orderBy("seq").collect()
    assert [r.report_number for r in rows] == ["a", "b", "c"]
    assert rows[0].seq == 8


@pytest.mark.parametrize("response", ['{"report_number": "a"}', '[{"report_number": "a"}', "[1]", "[null]", '[{"report_number": "a"}] x', "[] []", ""])
def test_unreadable_page_fails(spark, response):
    with pytest.raises(Exception, match="not a JSON array of records"):
        page_records(spark.createDataFrame([(1, DAY, 0, response)], PAGES), DAY, DAY).collect()


def test_zone_moves_count_every_pair(spark):
    def zones(*boxes):
        rows = [(i, f"z{i}", None, "Polygon", json.dumps({"type": "Polygon", "coordinates": [[[a, 0], [b, 0], [b, 1], [a, 1], [a, 0]]]}))
                for i, (a, b) in enumerate(boxes)]
        return spatial.zone_geometry(spark.createDataFrame(rows, "zone_id long, name string, area_name string, geometry_type string, geometry string"))
    points = spark.createDataFrame([(0.5, 0.5), (1.5, 0.5), (1.5, 0.5), (9.0, 0.5)], "longitude double, latitude double")
    moves = spatial.zone_moves(points, zones((0, 1), (1, 2)), zones((0, 2), (1, 3))).collect()
    assert {(r.old_zone_id, r.new_zone_id): r.incident_count for r in moves} == {(0, 0): 1, (1, 0): 2, (1, 1): 2, (None, None): 1}


def test_row_changes(spark):
    schema = "report_number string, beat string, latitude double"
    before = spark.createDataFrame([("same", None, 1.0), ("moved", "K1", 1.0), ("gone", "K1", 1.0)], schema)
    after = spark.createDataFrame([("same", None, 1.0), ("moved", None, 2.0), ("new", "K2", 1.0)], schema)
    assert {tuple(r) for r in row_changes(before, after).withColumn("changed_columns", F.array_join("changed_columns", "+")).collect()} == {
        ("moved", "changed", "beat+latitude", None, 2.0), ("gone", "removed", "", "K1", 1.0), ("new", "added", "", "K2", 1.0)}


def test_touched_rows_are_found_once(spark):
    schema = "report_number string, seq bigint, record map<string,string>"
    store = spark.createDataFrame([(f"r{n}", n, {"a": str(n)}) for n in range(4)], schema)
    before, after = changes.touched_records(store, spark.createDataFrame([("r1", 9, {"b": "x"}), ("new", 8, {"a": "y"})], schema))
    assert before.inputFiles() and set(before.inputFiles()) == set(after.inputFiles())
    assert [(r.report_number, r.record) for r in before.collect()] == [("r1", {"a": "1"})]
    assert {r.report_number: r.record for r in after.collect()} == {"r1": {"a": "1", "b": "x"}, "new": {"a": "y"}}


def test_one_late_run_equals_a_plain_one(spark, tiny_dir):
    late = dt.date(2027, 1, 1)
    once = {r.report_number: r for r in catalog.successive_ingests(spark, tiny_dir, [late]).collect()}
    assert once == {r.report_number: r for r in catalog.incremental_ingest(spark, tiny_dir, late).collect()}


def test_reports_agree_with_the_single_datasets(spark, tiny_dir):
    counts = {(r.dataset, r.label_1, r.label_2): r.incident_count for r in catalog.dashboard_refresh(spark, tiny_dir).collect()}
    assert counts["faceted_total", None, None] == catalog.faceted_total(spark, tiny_dir, catalog.TWO_PRECINCTS).first()[0]
    for r in catalog.zone_totals_filled(spark, tiny_dir).collect():
        assert counts["zone_totals_filled", str(r.zone_id), None] == r.incident_count
    figures = {(r.stage, r.metric, r.label): r.value for r in catalog.daily_run_report(spark, tiny_dir).collect()}
    stats = catalog.ingest_stats(spark, tiny_dir).first()
    assert [figures["ingest", m, ""] for m in ("new_records", "start_date", "end_date")] == [str(v) for v in stats]
    assert figures["clean", "row_count", ""] == str(catalog.ingestion_job(spark, tiny_dir).count())
    assert figures["joined", "columns", ""].endswith("geometry, zone_id, zone_name, area_name")
