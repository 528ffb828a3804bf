"""Estimates, alerts, map squares and labels on small hand-made tables with worked-out results."""

from __future__ import annotations

import datetime as dt

import pytest

from incidentlens.operators import tiles, trends
from incidentlens.operators.labels import unified_labels, with_unified_labels

DAY = dt.datetime(2025, 5, 1, 12)


def _later(days):
    return DAY + dt.timedelta(days=days)


def test_nowcast_completes_the_latest_days(spark):
    # Two days ago: one report at once, one after two days. Today: one at once. A report from after today doesn't count.
    rows = [(_later(-2), _later(-2)), (_later(-2), _later(0)), (_later(0), _later(0)), (_later(-2), _later(1))]
    found = {r.day: r for r in trends.report_nowcast(spark.createDataFrame(rows, "offense_date timestamp_ntz, report_date_time timestamp_ntz"), DAY.date()).collect()}
    assert len(found) == 61
    today, before = found[DAY.date()], found[DAY.date() - dt.timedelta(days=2)]
    assert (today.reported_count, today.completeness, today.expected_count) == (1, 0.5, 2.0)
    assert (before.reported_count, before.completeness, before.expected_count) == (2, 1.0, 2.0)


@pytest.mark.parametrize(("rows", "surges"), [(4, 0), (5, 1)])
def test_surge_needs_more_than_the_usual_spread(spark, rows, surges):
    usual = [(1, "z", "PERSON", _later(n)) for n in range(28)]
    recent = spark.createDataFrame(usual + [(1, "z", "PERSON", _later(28))] * rows, "zone_id int, zone_name string, crime_against_category string, offense_date timestamp_ntz")
    found = trends.surge_days(recent).collect()
    assert [(r.day, r.incident_count, r.baseline) for r in found] == [(_later(28).date(), rows, 1.0)] * surges


def test_unplaced_incidents_follow_their_beat(spark):
    joined = spark.createDataFrame([("K1", 1)] * 3 + [("K1", 2), ("M", 2), ("K1", None), ("new", None)], "beat string, zone_id int")
    unplaced = spark.createDataFrame([("K1",), ("M",)], "beat string")
    zones = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "zone_id int, name string")
    found = {r.zone_id: (r.placed_count, round(r.added_count, 9)) for r in trends.zone_estimates(zones, joined, unplaced).collect()}
    assert found == {1: (3, 2 * 0.75 + 0.6), 2: (2, 2 * 0.25 + 1 + 0.4), 3: (0, 0.0)}
    nothing = trends.zone_estimates(zones, joined.where("zone_id is null"), unplaced)
    assert {r.added_count for r in nothing.collect()} == {0.0}


def test_squares_of_each_zoom_count_every_marker(spark):
    markers = spark.createDataFrame([(47.6, -122.3, "red"), (47.6, -122.3, "blue"), (-33.9, 151.2, "green"), (86.0, 0.0, "red"), (0.0, 180.0, "red")],
                                    "latitude double, longitude double, color string")
    rows = tiles.marker_tiles(markers).collect()
    assert all(sum(r.incident_count for r in rows if r.zoom == z) == 3 for z in range(8, 17))
    deep = next(r for r in rows if r.zoom == 8 and r.incident_count == 2)
    assert (deep.tile_x, deep.tile_y, deep.color) == (41, 89, "blue")
    assert (deep.cell_x // 16, deep.cell_y // 16) == (deep.tile_x, deep.tile_y)


def test_spellings_of_a_label_are_unified(spark):
    rows = [("Café  One ",), ("CAFÉ ONE",), ("CAFÉ ONE",), ("other",), (None,)]
    clean = spark.createDataFrame(rows, "precinct string")
    labels = unified_labels(clean, ["precinct"])
    assert {tuple(r)[1:] for r in labels.collect()} == {
        ("Café  One ", "CAFÉ ONE", 1, 3), ("CAFÉ ONE", "CAFÉ ONE", 2, 3), ("other", "other", 1, 1)}
    unified = with_unified_labels(clean, labels)
    assert sorted(r.precinct or "" for r in unified.collect()) == ["", *["CAFÉ ONE"] * 3, "other"]
    assert all(r.spelling == r.label for r in unified_labels(unified, ["precinct"]).collect())
