"""Zone polygons and the point-in-polygon left join.

A point is in a zone when it lies strictly inside the outer ring of one of the
zone's parts and neither inside nor on any hole of that part; a point on any
ring's edge or vertex is in no part of that zone. Points in no zone keep one
row with null zone columns; points in overlapping zones get one row per zone.

Plan. Catalyst has no spatial index, so the join is written as an equi-join
on a grid cell plus an exact test:

* Every zone's bounding box is cut into square cells. Their size suits the
  typical zone; a few very large zones just have more cells, unless the whole
  grid would pass a bound that grows with the number of zones.
* In a cell that no edge of a zone touches, all points are inside or all are
  outside. The grid marks the first kind and leaves out the second, so points
  well within a large zone never meet its outline.
* For other cells the grid keeps only the ring edges whose y-range reaches the
  cell's row. A horizontal ray from a point crosses only edges that span the
  point's y, and an edge that holds the point spans it too, so the filtered
  edges decide the test exactly while each candidate checks a handful of edges
  instead of the whole outline.
* Each point computes its own cell and joins the grid on it; the containment
  test runs inside the join condition, so a left outer join gives the
  "keep unmatched points" rule directly.

The grid is derived from the zones alone. One aggregate over the zones gives
their count, the cell size and a proven upper bound on the grid's size
(zones times cells per zone, edges times the cells they can be copied to).
The grid is broadcast only when that bound, or else its measured size, is under
``broadcast_limit_bytes``; the join then needs no shuffle of the incidents
at all. Past the bound it is an ordinary shuffled equi-join on the cell,
where adaptive execution splits cells that hold many points.

The containment test uses only multiplications and comparisons (no division),
so points on edges made of exact binary fractions are classified exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.functions.geometry import geojson_coordinates, make_point, srid_of, srid_tag

# Cells along the longer side of a typical zone's bounding box.
CELLS_PER_SIDE = 4

# Most cells of the grid: a fixed number, and so many more for each zone.
GRID_CELLS, CELLS_PER_ZONE = 16_384, 64

# Largest grid (in estimated bytes) that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Points in one cell above which the cell is joined by broadcast when the grid is shuffled.
HOT_CELL_ROWS = 100_000

# Estimated bytes per grid row and per edge kept in it.
_ROW_BYTES = 64
_EDGE_BYTES = 48

JOIN_ZONE_COLUMNS = ["zone_id", "zone_name", "area_name"]


class NoZonesError(ValueError):
    """Raised when the zone input has no rows."""


class CoordinateSystemMismatch(ValueError):
    """Raised when the two join inputs are tagged with different coordinate systems."""


def require_zones(zones: DataFrame) -> None:
    """Fail when there are no zones: the join would silently match nothing."""
    if zones.isEmpty():
        raise NoZonesError("the zone input has no rows")


def check_srid(points_srid: int, zones_srid: int) -> None:
    """Both inputs must be tagged with the same coordinate system."""
    if points_srid != zones_srid:
        raise CoordinateSystemMismatch(
            f"points are tagged EPSG:{points_srid} but zones are tagged EPSG:{zones_srid}"
        )


def zone_geometry(zones: DataFrame, check_not_empty: bool = True) -> DataFrame:
    """One row per zone: labels and the geometry as a uniform multipolygon.

    ``coordinates`` is part, ring, vertex, [longitude, latitude]; a Polygon is
    wrapped as a multipolygon of one part. The counts cover all parts and
    rings, closing vertices included.
    """
    if check_not_empty:
        require_zones(zones)
    kind = F.coalesce(F.get_json_object(F.col("geometry"), "$.type"), F.col("geometry_type"))
    coords = geojson_coordinates(kind, F.col("geometry"))
    rings = F.flatten(F.col("coordinates"))
    return (
        zones.select(
            F.col("zone_id"),
            F.col("name").alias("zone_name"),
            F.col("area_name"),
            F.col("geometry_type"),
            coords.alias("coordinates", metadata=srid_tag(srid_of(zones, "geometry"))),
        )
        .withColumn("part_count", F.size("coordinates"))
        .withColumn("ring_count", F.aggregate("coordinates", F.lit(0), lambda acc, p: acc + F.size(p)))
        .withColumn("vertex_count", F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r)))
    )


def zone_edges(geometry: DataFrame) -> DataFrame:
    """One row per ring edge: zone, part, ring (0 = outer), and its two end points.

    Rings are closed by an edge from the last vertex back to the first; for a
    ring that already repeats its first vertex that edge has length zero and
    changes nothing.
    """
    parts = geometry.select("zone_id", F.posexplode("coordinates").alias("part", "rings"))
    rings = parts.select("zone_id", "part", F.posexplode("rings").alias("ring", "pts"))
    n = F.size("pts")
    return rings.select(
        "zone_id", "part", "ring",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), n - 1),
                lambda i: F.struct(
                    F.col("pts")[i][0].alias("x1"), F.col("pts")[i][1].alias("y1"),
                    F.col("pts")[(i + 1) % n][0].alias("x2"), F.col("pts")[(i + 1) % n][1].alias("y2"),
                ),
            )
        ).alias("e"),
    ).where(n > 0).select("zone_id", "part", "ring", "e.*")


def zone_extent_stats(geometry: DataFrame) -> dict:
    """One small aggregate over the zones: their number, the typical longer side, and sums that bound a grid's size."""
    pts = F.flatten(F.flatten(F.col("coordinates")))
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    boxes = geometry.select((F.array_max(xs) - F.array_min(xs)).alias("w"), (F.array_max(ys) - F.array_min(ys)).alias("h"), "vertex_count")
    area, sides = F.col("w") * F.col("h"), F.col("w") + F.col("h")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return boxes.agg(
        F.count("*").alias("zones"),
        F.percentile_approx(F.greatest("w", "h"), 0.5).alias("extent"),
        total(area).alias("area"), total(sides).alias("sides"),
        total("vertex_count").alias("vertices"),
        total(F.col("vertex_count") * area).alias("vertex_area"), total(F.col("vertex_count") * sides).alias("vertex_sides"),
    ).first().asDict()


def _cells_bound(number: float, area: float, sides: float, size: float) -> float:
    """Most cells of boxes with these sums: a box reaches at most side / size + 2 cells each way."""
    return area / size**2 + 2 * sides / size + 4 * number


def _cell_size(stats: dict) -> float:
    """A quarter of the typical zone, doubled until the grid has few enough cells."""
    size = float(stats["extent"] or 0) / CELLS_PER_SIDE or 1.0
    while _cells_bound(stats["zones"], stats["area"], stats["sides"], size) > GRID_CELLS + CELLS_PER_ZONE * stats["zones"]:
        size *= 2
    return size


def grid_size_bound(stats: dict, cell_size: float) -> int:
    """Upper bound, in bytes, of the grid built with ``cell_size``, if every cell kept all edges of its zone."""
    rows = _cells_bound(stats["zones"], stats["area"], stats["sides"], cell_size)
    edges = _cells_bound(stats["vertices"], stats["vertex_area"], stats["vertex_sides"], cell_size)
    return int(rows * _ROW_BYTES + edges * _EDGE_BYTES)


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("bigint")


def zone_grid(geometry: DataFrame, cell_size: float) -> DataFrame:
    """One row per (zone, cell) that may hold points of the zone, with the ring edges in that cell's row.

    Columns: cx, cy, zone_id, zone_name, area_name and ``rings``, an array of
    (part, hole, edges) for the rings that have an edge spanning the row. It is
    empty where the whole cell lies in the zone.
    """
    edges = zone_edges(geometry)
    bbox = edges.groupBy("zone_id").agg(
        F.least(F.min("x1"), F.min("x2")).alias("min_x"), F.greatest(F.max("x1"), F.max("x2")).alias("max_x"),
        F.least(F.min("y1"), F.min("y2")).alias("min_y"), F.greatest(F.max("y1"), F.max("y2")).alias("max_y"),
    )
    cells = bbox.select(
        "zone_id",
        F.explode(F.sequence(_cell(F.col("min_x"), cell_size), _cell(F.col("max_x"), cell_size))).alias("cx"),
        _cell(F.col("min_y"), cell_size).alias("cy_lo"),
        _cell(F.col("max_y"), cell_size).alias("cy_hi"),
    ).select("zone_id", "cx", F.explode(F.sequence("cy_lo", "cy_hi")).alias("cy"))
    # Rows of cells each edge's y-range reaches, by the same floor rule as the points.
    edge_rows = edges.select(
        "zone_id", "part", "ring",
        F.struct("x1", "y1", "x2", "y2").alias("edge"),
        F.explode(F.sequence(_cell(F.least("y1", "y2"), cell_size),
                             _cell(F.greatest("y1", "y2"), cell_size))).alias("cy"),
    )
    ring_edges = edge_rows.groupBy("zone_id", "cy", "part", "ring").agg(F.collect_list("edge").alias("edges"))
    rings = ring_edges.groupBy("zone_id", "cy").agg(
        F.collect_list(F.struct("part", (F.col("ring") > 0).alias("hole"), "edges")).alias("rings")
    )
    labels = geometry.select("zone_id", "zone_name", "area_name")
    spans = lambda e: F.col("cx").between(_cell(F.least(e["x1"], e["x2"]), cell_size), _cell(F.greatest(e["x1"], e["x2"]), cell_size))
    outlined = F.exists("rings", lambda r: F.exists(r["edges"], spans))
    centre = [(F.col(c) + 0.5) * cell_size for c in ("cx", "cy")]
    return (
        cells.join(rings, ["zone_id", "cy"], "inner").withColumn("outlined", outlined)
        .where(F.col("outlined") | strictly_inside(*centre, F.col("rings")))
        .withColumn("rings", F.when(F.col("outlined"), F.col("rings")).otherwise(F.slice("rings", 1, 0)))
        .join(labels, "zone_id")
        .select("cx", "cy", "zone_id", "zone_name", "area_name", "rings")
    )


def _crosses(px: Column, py: Column, e: Column) -> Column:
    """The rightward horizontal ray from (px, py) crosses edge ``e`` (half-open in y)."""
    dy = e["y2"] - e["y1"]
    side = (e["x2"] - e["x1"]) * (py - e["y1"]) - (px - e["x1"]) * dy
    return ((e["y1"] > py) != (e["y2"] > py)) & (side * dy > F.lit(0.0))


def _on_edge(px: Column, py: Column, e: Column) -> Column:
    """(px, py) lies on the closed segment ``e``."""
    side = (e["x2"] - e["x1"]) * (py - e["y1"]) - (px - e["x1"]) * (e["y2"] - e["y1"])
    return (
        (side == F.lit(0.0))
        & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
        & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
    )


def strictly_inside(px: Column, py: Column, rings: Column) -> Column:
    """Containment test over a grid row's rings (see the module docstring)."""
    def odd(r: Column) -> Column:
        return F.size(F.filter(r["edges"], lambda e: _crosses(px, py, e))) % 2 == 1

    on_boundary = F.exists(rings, lambda r: F.exists(r["edges"], lambda e: _on_edge(px, py, e)))
    in_part = F.exists(
        rings,
        lambda o: ~o["hole"] & odd(o) & ~F.exists(rings, lambda h: h["hole"] & (h["part"] == o["part"]) & odd(h)),
    )
    return ~on_boundary & in_part


def grid_bytes(grid: DataFrame, rings: str) -> int:
    """The estimated size of a grid, from its rows and the edges they keep."""
    edges = F.aggregate(rings, F.lit(0), lambda n, r: n + F.size(r["edges"]))
    found = grid.agg(F.count("*").alias("rows"), F.coalesce(F.sum(edges), F.lit(0)).alias("edges")).first()
    return found["rows"] * _ROW_BYTES + found["edges"] * _EDGE_BYTES


def grid_for_join(geometry: DataFrame, cell_size: float | None = None,
                  broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES) -> tuple[DataFrame, float, dict, bool]:
    """The zone grid, its cell size and zone statistics, and whether its size bound allows a broadcast.

    One aggregate over the zones gives the zone count, the cell size and a
    proven bound on the grid's size; an empty zone set fails here.
    """
    stats = zone_extent_stats(geometry)
    if stats["zones"] == 0:
        raise NoZonesError("the zone input has no rows")
    size = cell_size or _cell_size(stats)
    grid = zone_grid(geometry, size)
    fits = grid_size_bound(stats, size) <= broadcast_limit_bytes or grid_bytes(grid, "rings") <= broadcast_limit_bytes
    return grid, size, stats, fits


def zone_join(points: DataFrame, geometry: DataFrame, lon: str = "longitude", lat: str = "latitude",
              cell_size: float | None = None, broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
              hot_cell_rows: int = HOT_CELL_ROWS) -> DataFrame:
    """Left join of points to every zone that strictly contains them.

    Output: the input columns, ``geometry`` = {x: lon, y: lat}, then zone_id,
    zone_name and area_name (null when the point is in no zone).

    With a broadcast grid no incident moves. Otherwise points are joined to
    the grid by a shuffle on the cell, except points of hot cells (at least
    ``hot_cell_rows`` points; at most rows / ``hot_cell_rows`` such cells):
    those stay where they are and meet a broadcast of their cells' grid rows,
    when that measured slice fits the broadcast limit.
    """
    check_srid(srid_of(points, lon), srid_of(geometry, "coordinates"))
    grid, size, _, fits = grid_for_join(geometry, cell_size, broadcast_limit_bytes)
    grid = grid.select(
        F.col("cx").alias("_gx"), F.col("cy").alias("_gy"),
        *JOIN_ZONE_COLUMNS, F.col("rings").alias("_rings"),
    )
    keyed = points.withColumns({"_px": _cell(F.col(lon), size), "_py": _cell(F.col(lat), size)})
    cond = (
        (F.col("_px") == F.col("_gx")) & (F.col("_py") == F.col("_gy"))
        & ((F.size("_rings") == 0) | strictly_inside(F.col(lon), F.col(lat), F.col("_rings")))
    )
    if fits:
        joined = keyed.join(F.broadcast(grid), cond, "left")
    else:
        joined = _split_hot_cells(keyed, grid, cond, hot_cell_rows, broadcast_limit_bytes)
    return joined.select(
        *points.columns,
        make_point(F.col(lon), F.col(lat)).alias("geometry", metadata=srid_tag(srid_of(points, lon))),
        *JOIN_ZONE_COLUMNS,
    )


def _split_hot_cells(keyed: DataFrame, grid: DataFrame, cond: Column, hot_cell_rows: int,
                     broadcast_limit_bytes: int) -> DataFrame:
    hot = (
        keyed.groupBy("_px", "_py").agg(F.count("*").alias("_n"))
        .where(F.col("_n") >= hot_cell_rows).select("_px", "_py")
    )
    hot_grid = grid.join(F.broadcast(hot.select(F.col("_px").alias("_gx"), F.col("_py").alias("_gy"))),
                         ["_gx", "_gy"], "left_semi")
    if not 0 < grid_bytes(hot_grid, "_rings") <= broadcast_limit_bytes:
        return keyed.join(grid, cond, "left")
    hot_points = keyed.join(F.broadcast(hot), ["_px", "_py"], "left_semi")
    cold_points = keyed.join(F.broadcast(hot), ["_px", "_py"], "left_anti")
    return cold_points.join(grid, cond, "left").unionByName(
        hot_points.join(F.broadcast(hot_grid), cond, "left"), allowMissingColumns=False,
    )


def join_match_stats(joined: DataFrame, key: str = "report_number") -> DataFrame:
    """One row: joined rows, rows with a zone, distinct incidents, incidents in no zone.

    Per-incident flags are reduced map-side before the single shuffle by key.
    """
    per_incident = joined.groupBy(key).agg(
        F.count("*").alias("rows"),
        F.count("zone_id").alias("matched"),
    )
    return per_incident.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum("matched"), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.count("*").cast("bigint").alias("incidents"),
        F.count_if(F.col("matched") == 0).cast("bigint").alias("unmatched_incidents"),
    )


def zone_totals(joined: DataFrame) -> DataFrame:
    """Joined rows per zone name; rows in no zone are left out."""
    return (
        joined.where(F.col("zone_name").isNotNull())
        .groupBy("zone_name").agg(F.count("*").cast("bigint").alias("incident_count"))
    )


def zone_totals_filled(zones: DataFrame, totals: DataFrame) -> DataFrame:
    """Every zone with its total, 0 when it has none or its name is null."""
    return (
        zones.select("zone_id", F.col("name").alias("zone_name"))
        .join(totals, "zone_name", "left")
        .select("zone_id", "zone_name", F.coalesce("incident_count", F.lit(0)).cast("bigint").alias("incident_count"))
    )


def choropleth_classes(filled: DataFrame, classes: int = 6) -> DataFrame:
    """Each zone's equal-width class of its count, 1..classes, with the maximum in the last class.

    With lo and hi the least and greatest count, class k holds counts with
    lo + (k-1)(hi-lo)/classes <= n < lo + k(hi-lo)/classes; computed in exact
    integer arithmetic. The window spans the zone table only.
    """
    everything = Window.partitionBy()
    lo = F.min("incident_count").over(everything)
    hi = F.max("incident_count").over(everything)
    k = F.floor((F.col("incident_count") - lo) * F.lit(classes) / (hi - lo)) + 1
    klass = F.when(hi == lo, F.lit(1)).otherwise(F.least(k, F.lit(classes)))
    return filled.select("zone_id", "zone_name", "incident_count", klass.cast("int").alias("class"))


def zone_moves(points: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Points per pair of a zone of the ``old`` and a zone of the ``new`` map that contain them.

    A point in no zone of a map has one null zone there, so every point counts at least once.
    """
    on_old = zone_join(points.select("longitude", "latitude"), old).select(
        "longitude", "latitude", F.col("zone_id").alias("old_zone_id"), F.col("zone_name").alias("old_zone_name"),
    )
    pairs = zone_join(on_old, new).withColumnsRenamed({"zone_id": "new_zone_id", "zone_name": "new_zone_name"})
    return pairs.groupBy("old_zone_id", "new_zone_id", "old_zone_name", "new_zone_name").agg(
        F.count("*").cast("bigint").alias("incident_count"),
    )
