"""Map markers merged into small squares, so that a map of any number of markers loads only what it shows.

The map is cut as web maps are: 2^z by 2^z tiles at zoom z, counted from the
north-west corner. Each tile is split into 16 by 16 squares, which are the tiles
four levels deeper.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZOOMS = range(8, 17)
DEEPER = 4
MOST_LATITUDE = 85.05
COLUMNS = ["zoom", "tile_x", "tile_y", "cell_x", "cell_y", "incident_count", "latitude", "longitude", "color"]


def tile_of(longitude: Column, latitude: Column, zoom: int) -> tuple[Column, Column]:
    """The tile's x and y."""
    x = F.floor(2**zoom * (longitude + 180) / 360)
    return x, F.floor(2**zoom * (1 - F.asinh(F.tan(F.radians(latitude))) / math.pi) / 2)


def marker_tiles(markers: DataFrame) -> DataFrame:
    """One row per zoom and square with markers: their number, mean position and most frequent colour.

    Markers outside [-180, 180) or beyond 85.05 degrees of latitude have no
    place on such a map. They are counted once, in the squares of the deepest
    zoom; the squares of other zooms add up those within them.
    """
    deepest = ZOOMS[-1] + DEEPER
    x, y = tile_of(F.col("longitude"), F.col("latitude"), deepest)
    shown = markers.where((F.col("longitude") >= -180) & (F.col("longitude") < 180) & (F.abs("latitude") <= MOST_LATITUDE))
    exact = lambda c: F.col(c).cast("decimal(20,15)")  # sums then don't depend on the order of rows
    squares = (shown.groupBy(x.alias("x"), y.alias("y"), "color")
               .agg(F.count("*").alias("n"), F.sum(exact("latitude")).alias("lat"), F.sum(exact("longitude")).alias("lon")))
    zoomed = squares.withColumn("zoom", F.explode(F.array(*map(F.lit, ZOOMS))))
    cell = lambda c: F.expr(f"shiftright({c}, {ZOOMS[-1]} - zoom)")
    by_color = (zoomed.groupBy("zoom", cell("x").alias("cell_x"), cell("y").alias("cell_y"), "color")
                .agg(F.sum("n").alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon")))
    total = F.sum("n")
    return (by_color.groupBy("zoom", "cell_x", "cell_y")
            .agg(total.alias("incident_count"), (F.sum("lat").cast("double") / total).alias("latitude"), (F.sum("lon").cast("double") / total).alias("longitude"),
                 F.min_by("color", F.struct(-F.col("n"), F.col("color"))).alias("color"))
            .withColumns({"tile_x": F.shiftright("cell_x", DEEPER), "tile_y": F.shiftright("cell_y", DEEPER)}).select(*COLUMNS))


def write_tiles(squares: DataFrame, path: str) -> None:
    """Writes squares to the new folder ``path``, in a folder for each zoom and sorted by tile.

    A reader of one tile then skips the other zooms' folders, and by the files'
    column ranges nearly all other tiles.
    """
    order = ["zoom", "tile_x", "tile_y"]
    squares.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("zoom").parquet(path)
