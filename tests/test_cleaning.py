"""Typing and cleaning rules, on invented records that exercise each rule."""

from __future__ import annotations

import datetime as dt

from incidentlens.operators import cleaning

STORE_SCHEMA = "report_number string, seq bigint, record map<string,string>"


def good(**overrides):
    record = {
        "report_number": "R1", "report_date_time": "2025-03-02T10:00:00.000",
        "offense_date": "2025-03-01T09:30:15.250", "nibrs_crime_against_category": "PROPERTY",
        "offense_sub_category": "LARCENY-THEFT", "offense_category": "PROPERTY CRIME",
        "nibrs_offense_code": "23H", "nibrs_offense_code_description": "All Other Larceny",
        "precinct": "NORTH", "sector": "N", "beat": "N1", "neighborhood": "DOWNTOWN CORE ",
        "longitude": "-100.5", "latitude": "40.25",
    }
    record.update(overrides)
    return record


def _store(spark, records):
    return spark.createDataFrame([(f"K{i}", i, r) for i, r in enumerate(records)], STORE_SCHEMA)


def test_typed_parses_row_by_row_and_keeps_text(spark):
    records = [
        good(),
        good(report_number="R2", offense_date="2025-03-01", report_date_time="UNKNOWN"),
        {"REPORT_NUMBER": "R3", "Offense_Date": "2025-03-01 08:00:00"},
    ]
    typed = {r.report_number: r for r in cleaning.typed_incidents(_store(spark, records)).collect()}
    assert typed["R1"].offense_date == dt.datetime(2025, 3, 1, 9, 30, 15, 250000)
    assert typed["R2"].offense_date == dt.datetime(2025, 3, 1)
    assert typed["R2"].report_date_time is None
    assert typed["R3"].offense_date == dt.datetime(2025, 3, 1, 8, 0)
    assert typed["R1"].neighborhood == "DOWNTOWN CORE "


def test_clean_rules(spark):
    # Invented records, one per cleaning rule.
    records = [
        good(report_number="KEEP"),
        good(report_number="KEEP"),                                   # whole-row copy
        good(report_number="DASH", precinct="-"),                    # placeholder precinct
        good(report_number="DASHCAT", nibrs_crime_against_category="-"),
        good(report_number="REDACTED", latitude="REDACTED"),
        good(report_number="MINUSONE", latitude="-1.0"),
        good(report_number="MINUSONE_INT", latitude="-1"),           # passes the mask screen
        good(report_number="NA", longitude="N/A"),
        good(report_number="EMPTY", latitude=""),
        good(report_number="NOTCRIME", nibrs_crime_against_category="NOT_A_CRIME"),
        good(report_number="ZERO", longitude="0.0", latitude="0"),
        good(report_number="ONEZERO", longitude="0.0"),              # only one coordinate zero
        good(report_number="LOWER", nibrs_crime_against_category="property"),
        {k: v for k, v in good(report_number="NOBEAT").items() if k != "beat"},
        good(report_number="NULLCAT", nibrs_crime_against_category=None),
    ]
    clean = {r.report_number: r for r in cleaning.clean_incidents(cleaning.typed_incidents(_store(spark, records))).collect()}
    assert sorted(clean) == ["KEEP", "LOWER", "MINUSONE_INT", "ONEZERO"]
    assert clean["KEEP"].offense_date == dt.datetime(2025, 3, 1, 9, 30, 15)
    assert clean["MINUSONE_INT"].latitude == -1.0
    assert clean["LOWER"].crime_against_category == "property"
    assert clean["KEEP"].neighborhood == "DOWNTOWN CORE "
    assert list(cleaning.clean_incidents(cleaning.typed_incidents(_store(spark, records))).columns) == cleaning.CLEAN_COLUMNS


def test_category_audit_and_duplicates(spark):
    records = [
        good(report_number="A"), good(report_number="A"),
        good(report_number="B", latitude="REDACTED"),
        good(report_number="C", nibrs_crime_against_category="NOT_A_CRIME"),
        good(report_number="D", nibrs_crime_against_category=None),
        good(report_number="E", precinct="-"),
    ]
    typed = cleaning.typed_incidents(_store(spark, records))
    audit = {r.category: (r.before_count, r.after_count) for r in cleaning.category_audit(typed).collect()}
    assert audit == {"PROPERTY": (2, 1), "NOT_A_CRIME": (1, 0)}
    dup = cleaning.duplicate_report(typed).first()
    assert (dup.typed_rows, dup.distinct_rows, dup.duplicate_rows, dup.had_duplicates) == (6, 5, 1, True)


def test_empty_store_gives_empty_typed_tables(spark):
    empty = spark.createDataFrame([], STORE_SCHEMA)
    typed = cleaning.typed_incidents(empty)
    assert typed.count() == 0
    assert cleaning.clean_incidents(typed).columns == cleaning.CLEAN_COLUMNS


def test_datetime_validity_counts(spark):
    records = [
        good(offense_date="2025-02-30T00:00:00"), good(offense_date="2025-01-02 03:04:05"),
        good(offense_date="2025-01-02"), good(offense_date="UNKNOWN"), good(offense_date=None),
        {"report_number": "X"},
    ]
    row = cleaning.datetime_validity(_store(spark, records)).first()
    assert (row.valid_count, row.invalid_count) == (2, 2)
