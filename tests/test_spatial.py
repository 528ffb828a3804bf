"""The point-in-polygon join: boundary rules, holes, overlaps, strategies and plan shape."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from incidentlens.functions.geometry import srid_of, with_srid
from incidentlens.operators import spatial
from incidentlens.session import stored

ZONES_SCHEMA = (
    "zone_id bigint, name string, area_name string, tract string, geoid string, land_area bigint, "
    "water_area bigint, geometry_type string, geometry string"
)


def square(x0, y0, x1, y1, clockwise=False):
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    return ring[::-1] if clockwise else ring


def make_zones(spark):
    # Invented zones: a square with a square hole, a neighbour sharing its
    # right edge, a two-part zone whose second part overlaps the first zone,
    # and a zone with null labels.
    shapes = [
        (0, "A", "AREA 1", "Polygon", [square(0, 0, 4, 4), square(1, 1, 2, 2, clockwise=True)]),
        (1, "B", "AREA 1", "Polygon", [square(4, 0, 8, 4, clockwise=True)]),
        (2, "C", "AREA 2", "MultiPolygon", [[square(0, 6, 2, 8)], [square(3, 3, 5, 5)]]),
        (3, None, None, "Polygon", [square(10, 10, 11, 11)]),
    ]
    rows = [
        (zid, name, area, "000123", "99000000123", 1, None, kind,
         json.dumps({"type": kind, "coordinates": coords}))
        for zid, name, area, kind, coords in shapes
    ]
    return spark.createDataFrame(rows, ZONES_SCHEMA)


def ray_inside(px, py, ring):
    inside = False
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if (y1 > py) != (y2 > py):
            if px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


def on_ring(px, py, ring):
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
        if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return True
    return False


def brute_force_zones(px, py, zones):
    """Zones strictly containing (px, py), by the documented rule."""
    hits = []
    for zid, parts in zones.items():
        if any(on_ring(px, py, ring) for part in parts for ring in part):
            continue
        if any(ray_inside(px, py, part[0]) and not any(ray_inside(px, py, h) for h in part[1:]) for part in parts):
            hits.append(zid)
    return sorted(hits)


def _points(spark, pts):
    return spark.createDataFrame([(f"P{i}", x, y) for i, (x, y) in enumerate(pts)],
                                 "report_number string, longitude double, latitude double")


def _assignments(joined):
    out = {}
    for r in joined.collect():
        out.setdefault(r.report_number, []).append(r.zone_id)
    return {k: sorted(v, key=lambda z: -1 if z is None else z) for k, v in out.items()}


def test_boundary_hole_overlap_and_misses(spark):
    geometry = spatial.zone_geometry(make_zones(spark))
    pts = [
        (0.5, 0.5),   # inside A
        (1.5, 1.5),   # in A's hole
        (1.0, 1.5),   # on the hole's edge
        (4.0, 2.0),   # on the shared edge of A and B
        (4.0, 4.0),   # vertex of A and B, strictly inside C's second part
        (3.5, 3.5),   # inside A and inside C's second part
        (6.0, 2.0),   # inside B
        (9.0, 9.0),   # in no zone
        (10.5, 10.5), # zone with null labels
        (0.0, 0.0),   # A's corner
    ]
    got = _assignments(spatial.zone_join(_points(spark, pts), geometry))
    assert got == {
        "P0": [0], "P1": [None], "P2": [None], "P3": [None], "P4": [2],
        "P5": [0, 2], "P6": [1], "P7": [None], "P8": [3], "P9": [None],
    }


def test_geometry_counts(spark):
    g = {r.zone_id: r for r in spatial.zone_geometry(make_zones(spark)).collect()}
    assert (g[0].part_count, g[0].ring_count, g[0].vertex_count) == (1, 2, 10)
    assert (g[2].part_count, g[2].ring_count, g[2].vertex_count) == (2, 2, 10)
    assert g[0].coordinates[0][0][1] == [4.0, 0.0]


def test_no_zones_fails(spark):
    with pytest.raises(spatial.NoZonesError):
        spatial.zone_geometry(make_zones(spark).limit(0))


def test_coordinate_systems_must_agree(spark):
    geometry = spatial.zone_geometry(make_zones(spark))
    points = _points(spark, [(1.0, 1.0)])
    with pytest.raises(spatial.CoordinateSystemMismatch):
        spatial.zone_join(with_srid(points, "longitude", 3857), geometry)
    assert srid_of(stored(spatial.zone_join(points, geometry), "joined"), "geometry") == 4326


@pytest.mark.parametrize("cell_size", [None, 0.25, 3.0])
def test_matches_brute_force_on_grid_points(spark, cell_size):
    rng = random.Random(3)
    pts = [(rng.randint(-4, 48) / 4, rng.randint(-4, 48) / 4) for _ in range(600)]
    pts += [(rng.uniform(-1, 12), rng.uniform(-1, 12)) for _ in range(300)]
    zones = make_zones(spark)
    shapes = {}
    for r in zones.collect():
        coords = json.loads(r.geometry)["coordinates"]
        shapes[r.zone_id] = [coords] if r.geometry_type == "Polygon" else coords
    got = _assignments(spatial.zone_join(_points(spark, pts), spatial.zone_geometry(zones), cell_size=cell_size))
    for i, (x, y) in enumerate(pts):
        expected = brute_force_zones(x, y, shapes) or [None]
        assert got[f"P{i}"] == expected, (x, y)


def test_a_zone_around_all_others_adds_no_outlines(spark):
    draw = random.Random(5)
    # Invented map: a hundred small squares, and a many-cornered ring far around them.
    boxes = [(n, f"z{n}", square(n % 10, n // 10, n % 10 + 1, n // 10 + 1)) for n in range(100)]
    ring = [[5 + 15 * math.cos(a / 50), 5 + 15 * math.sin(a / 50)] for a in range(315)]
    schema = "zone_id long, name string, area_name string, geometry_type string, geometry string"
    zones = spark.createDataFrame([(n, name, None, "Polygon", json.dumps({"type": "Polygon", "coordinates": [r]}))
                                   for n, name, r in [*boxes, (100, "city", [*ring, ring[0]])]], schema)
    points = [(draw.uniform(0, 10), draw.uniform(0, 10)) for _ in range(200)]

    def edges(zones):
        geometry = spatial.zone_geometry(zones)
        size = spatial.grid_for_join(geometry)[1]
        outlines = F.aggregate("rings", F.lit(0), lambda n, r: n + F.size(r["edges"]))
        kept = {(r.cx, r.cy): r.n for r in spatial.zone_grid(geometry, size).groupBy("cx", "cy").agg(F.sum(outlines).alias("n")).collect()}
        return sum(kept.get((math.floor(x / size), math.floor(y / size)), 0) for x, y in points)

    assert edges(zones) == edges(zones.where("zone_id < 100"))
    found = _assignments(spatial.zone_join(_points(spark, points), spatial.zone_geometry(zones)))
    assert all(found[f"P{i}"] == [int(x) + 10 * int(y), 100] for i, (x, y) in enumerate(points))


def test_broadcast_and_shuffled_grids_agree(spark, small_dir):
    from incidentlens.plans import catalog

    clean = catalog.clean_incidents(spark, small_dir)
    geometry = catalog.zone_geometry(spark, small_dir)
    broadcast = spatial.zone_join(clean, geometry)
    shuffled = spatial.zone_join(clean, geometry, broadcast_limit_bytes=0)
    key = ["report_number", "zone_id"]
    expected = sorted(broadcast.select(*key).collect())
    assert sorted(shuffled.select(*key).collect()) == expected
    # A grid too large to broadcast whole, whose busy cells (here any cell with 20 points)
    # meet a broadcast slice of the grid while the other cells are shuffled.
    almost = spatial.grid_bytes(spatial.grid_for_join(geometry)[0], "rings") - 1
    split = spatial.zone_join(clean, geometry, broadcast_limit_bytes=almost, hot_cell_rows=20)
    assert "Union" in split._jdf.queryExecution().executedPlan().toString()
    assert sorted(split.select(*key).collect()) == expected
    fallback = spatial.zone_join(clean, geometry, broadcast_limit_bytes=4096, hot_cell_rows=20)
    assert sorted(fallback.select(*key).collect()) == expected
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()


def test_join_plan_has_no_python_and_broadcasts_zones(spark, small_dir):
    from incidentlens.plans import catalog

    plan = catalog.zone_join(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "LeftOuter" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_every_incident_appears_and_counts_add_up(spark, small_dir):
    from incidentlens.plans import catalog

    stats = catalog.join_match_stats(spark, small_dir).first()
    clean = catalog.clean_incidents(spark, small_dir).count()
    assert stats.incidents == clean
    assert stats.joined_rows == stats.matched_rows + stats.unmatched_incidents
