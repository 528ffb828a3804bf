"""CSV, JDBC and zone-store outputs read back without loss."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from incidentlens.plans import catalog

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def _joined_rows(spark):
    # Invented text values that are awkward for CSV: quotes, commas, line
    # breaks, padding, accents, empty text and nulls.
    texts = ['say "hi", ok', "two\nlines", "  padded  ", "Zoë café", "", None, "back\\slash"]
    rows = []
    for i, t in enumerate(texts):
        rows.append((f"R{i}", dt.datetime(2025, 1, 2, 3, 4, 5, 123456), dt.datetime(2025, 1, 1, 0, 0, 1),
                     "PROPERTY", t, "PROPERTY CRIME", "23H", t, "N", "N", "N1", t,
                     -100.7265625, 40.125 + i, {"x": -100.7265625, "y": 40.125 + i},
                     None if i % 2 else i, t, None))
    schema = (
        "report_number string, report_date_time timestamp_ntz, offense_date timestamp_ntz, "
        "crime_against_category string, offense_sub_category string, offense_category string, "
        "offense_code string, offense_code_description string, precinct string, sector string, beat string, "
        "neighborhood string, longitude double, latitude double, geometry struct<x:double,y:double>, "
        "zone_id bigint, zone_name string, area_name string"
    )
    return spark.createDataFrame(rows, schema)


def test_export_keeps_every_delay_and_follows_the_selection(spark, small_dir):
    from incidentlens.operators.dashboard import FacetSelection

    rows = catalog.export_filtered(spark, small_dir).collect()
    delays = [r.report_delay_days for r in rows]
    assert min(delays) < 0 and max(delays) > 60
    assert all(r.geometry.startswith("POINT (") for r in rows)
    one = catalog.export_filtered(spark, small_dir, FacetSelection(precinct=["NORTH"])).collect()
    assert one and {r.precinct for r in one} == {"NORTH"}
    assert len(one) < len(rows)
