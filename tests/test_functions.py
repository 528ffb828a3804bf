"""Column builders: timestamp rules, name normalisation, WKT numbers, marker text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from incidentlens.functions.geometry import plain_decimal, point_to_wkt
from incidentlens.functions.markers import category_color, marker_label
from incidentlens.functions.names import normalize_name, normalize_name_column, rename_columns
from incidentlens.functions.timestamps import (
    is_iso_datetime, parse_timestamp, repair_datetime, report_delay_days, whole_seconds,
)


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")


def _by_index(df, col):
    return [r[col] for r in df.orderBy("i").collect()]


def test_parse_timestamp_accepts_only_the_documented_shapes(spark):
    texts = [
        "2025-03-01T10:20:30.123456", "2025-03-01 10:20:30", "2025-03-01T10:20", "2025-03-01",
        "2025-02-30T00:00:00", "2025-13-01", "2025-03-01T24:00:00", " 2025-03-01", "2025-03-01 ",
        "UNKNOWN", "", None, "2025-03-01T10:20:30.1234567", "2025-3-01",
    ]
    got = _by_index(_one_column(spark, texts).select("i", parse_timestamp(F.col("v")).alias("t")), "t")
    assert got[:4] == [
        dt.datetime(2025, 3, 1, 10, 20, 30, 123456), dt.datetime(2025, 3, 1, 10, 20, 30),
        dt.datetime(2025, 3, 1, 10, 20), dt.datetime(2025, 3, 1),
    ]
    assert got[4:] == [None] * 10


def test_iso_check_and_repair(spark):
    texts = [
        "2025-02-30T00:00:00", "2025-01-02T03:04:05.12", "2025-01-02 03:04:05", "2025-02-30 00:00:00",
        "2025-01-02", "2025-01-02 03:04:05.123", "", "UNKNOWN", " 2025-01-02T03:04:05",
    ]
    df = _one_column(spark, texts).select("i", is_iso_datetime(F.col("v")).alias("ok"),
                                          repair_datetime(F.col("v")).alias("fixed"))
    assert _by_index(df, "ok") == [True, True, False, False, False, False, False, False, False]
    assert _by_index(df, "fixed") == [
        "2025-02-30T00:00:00", "2025-01-02T03:04:05.12", "2025-01-02T03:04:05.000",
        None, None, None, None, None, None,
    ]


def test_report_delay_rounds_down(spark):
    base = dt.datetime(2025, 1, 10, 12, 0)
    pairs = [
        (base, base - dt.timedelta(hours=1)),
        (dt.datetime(2025, 1, 10, 23, 0), dt.datetime(2025, 1, 11, 1, 0)),
        (base, base + dt.timedelta(days=60, hours=23)),
        (base, base + dt.timedelta(days=61)),
    ]
    df = spark.createDataFrame([(i, o, r) for i, (o, r) in enumerate(pairs)],
                               "i int, o timestamp_ntz, r timestamp_ntz")
    got = _by_index(df.select("i", report_delay_days(F.col("o"), F.col("r")).alias("d")), "d")
    assert got == [-1, 0, 60, 61]


def test_whole_seconds_drops_the_fraction(spark):
    df = spark.createDataFrame([(0, dt.datetime(2025, 3, 9, 2, 30, 5, 999999))], "i int, v timestamp_ntz")
    assert _by_index(df.select("i", whole_seconds(F.col("v")).alias("w")), "w") == [dt.datetime(2025, 3, 9, 2, 30, 5)]


def test_normalize_names():
    assert normalize_name("nibrs_offense_code") == "offense_code"
    assert normalize_name("nibrs_group_a_b") == "group_a_b"
    assert normalize_name("NIBRS Offense Code") == "offense_code"
    assert normalize_name("a___b") == "a__b"
    assert rename_columns(["nibrs_offense_code", "beat"]) == ["offense_code", "beat"]


def test_normalize_name_column_matches_python(spark):
    names = ["nibrs_offense_code", "NIBRS Offense Code", "a___b", "__x__", ":@computed_region_zone", "Nibrsnibrs"]
    got = _by_index(_one_column(spark, names).select("i", normalize_name_column(F.col("v")).alias("n")), "n")
    assert got == [normalize_name(n) for n in names]


def test_plain_decimal_and_wkt(spark):
    values = [-122.5, 47.0, -100.7265625, 40.125, 0.0001, 1.0, -0.0, 12345678.9, 1e-7]
    got = _by_index(_one_column(spark, values, "double").select("i", plain_decimal(F.col("v")).alias("p")), "p")
    assert got == ["-122.5", "47", "-100.7265625", "40.125", "0.0001", "1", "0", "12345678.9", "0.0000001"]
    pts = spark.createDataFrame([(0, -122.5, 47.0), (1, 0.0001, 1.0), (2, None, 1.0)], "i int, x double, y double")
    wkt = _by_index(pts.select("i", point_to_wkt(F.struct("x", "y")).alias("w")), "w")
    assert wkt == ["POINT (-122.5 47)", "POINT (0.0001 1)", None]


def test_marker_colour_and_label(spark):
    df = spark.createDataFrame(
        [(0, "ALL OTHER", None), (1, "PROPERTY CRIME", "Z"), (2, "VIOLENT CRIME", "Z"), (3, "property crime", "Z")],
        "i int, c string, z string",
    )
    out = df.select("i", category_color(F.col("c")).alias("color"),
                    marker_label(F.col("z"), F.col("c"), F.lit("D"), F.lit(None)).alias("label"))
    assert _by_index(out, "color") == ["blue", "red", "green", "gray"]
    assert _by_index(out, "label")[0] == "Zone:  | Category: ALL OTHER | Description: D | Neighborhood: "
