"""Point and polygon expressions: points as structs, WKT text, GeoJSON parsing.

Spark has no enabled geometry type, so a point is ``STRUCT<x DOUBLE, y DOUBLE>``
(x = longitude, y = latitude) and a multipolygon is
``ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>``: part, ring, vertex, [x, y].

A column names its coordinate system in its metadata, which Parquet keeps. One
without a tag holds longitude and latitude in degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"


# EPSG code of longitude and latitude in degrees.
WGS84_SRID = 4326


def srid_tag(srid: int) -> dict[str, int]:
    """Metadata for a column in the coordinate system with this EPSG code."""
    return {"srid": srid}


def with_srid(df: DataFrame, column: str, srid: int) -> DataFrame:
    """Tags a column as being in a coordinate system; its values stay as they are."""
    return df.withMetadata(column, df.schema[column].metadata | srid_tag(srid))


def srid_of(df: DataFrame, column: str) -> int:
    """The coordinate system that a column is tagged with."""
    return df.schema[column].metadata.get("srid", WGS84_SRID)


def make_point(lon: Column, lat: Column) -> Column:
    return F.struct(lon.alias("x"), lat.alias("y"))


def plain_decimal(value: Column) -> Column:
    """Shortest text that reads back as the same double, in plain notation.

    Spark prints a double as its shortest round-trip text, in plain form with
    a trailing ``.0`` for whole numbers, or as ``d.dddE<n>`` below 1e-3 and
    from 1e7 on. Plain text only loses the ``.0``; exponent text has its
    digits shifted by the exponent. Zero, including negative zero, is ``0``.
    """
    text = value.cast("string")
    sign = F.regexp_extract(text, r"^(-?)", 1)
    # Mantissa digits without the point and without trailing zeros (at least one digit).
    digits = F.concat(
        F.regexp_extract(text, r"^-?([0-9])\.", 1),
        F.regexp_replace(F.regexp_extract(text, r"\.([0-9]*)E", 1), r"0+\z", ""),
    )
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)\z", 1).cast("int")
    shifted = (
        F.when(exponent < 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits))
        .when(F.length(digits) <= exponent + 1,
              F.concat(sign, digits, F.repeat(F.lit("0"), exponent + 1 - F.length(digits))))
        .otherwise(F.concat(sign, F.substring(digits, F.lit(1), exponent + 1), F.lit("."),
                            F.substring(digits, exponent + 2, F.lit(400))))
    )
    return (
        F.when(value == F.lit(0.0), F.lit("0"))
        .when(F.contains(text, F.lit("E")), shifted)
        .otherwise(F.regexp_replace(text, r"\.0\z", ""))
    )


def point_to_wkt(point: Column) -> Column:
    """``POINT (x y)`` with plain decimals, or null for a null point or coordinate."""
    x, y = point.getField("x"), point.getField("y")
    return F.when(
        point.isNotNull() & x.isNotNull() & y.isNotNull(),
        F.concat(F.lit("POINT ("), plain_decimal(x), F.lit(" "), plain_decimal(y), F.lit(")")),
    )


def geojson_coordinates(geometry_type: Column, geometry: Column) -> Column:
    """GeoJSON geometry text to multipolygon coordinates; a Polygon becomes one part."""
    coords = F.get_json_object(geometry, "$.coordinates")
    return (
        F.when(geometry_type == F.lit("MultiPolygon"), F.from_json(coords, MULTIPOLYGON_TYPE))
        .when(geometry_type == F.lit("Polygon"), F.array(F.from_json(coords, POLYGON_TYPE)))
    )


def geojson_text(geometry_type: Column, coordinates: Column) -> Column:
    """Multipolygon coordinates back to GeoJSON text of the given type."""
    return F.when(
        geometry_type == F.lit("Polygon"),
        F.to_json(F.struct(geometry_type.alias("type"), coordinates.getItem(0).alias("coordinates"))),
    ).otherwise(F.to_json(F.struct(geometry_type.alias("type"), coordinates.alias("coordinates"))))
