"""Typing and cleaning of raw incident records, with quality metrics.

``typed_incidents`` turns field maps into the fourteen analysis columns;
``clean_incidents`` applies the cleaning rules. Every cleaning step after
duplicate removal is a row-local predicate, so the whole chain is one
projection-and-filter stage plus a single shuffle for the whole-row
distinct, and the "survives cleaning" flag used by the category audit is one
boolean expression over the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.geometry import WGS84_SRID, srid_tag
from incidentlens.functions.names import normalize_name_column, rename_columns
from incidentlens.functions.timestamps import parse_timestamp, repair_datetime, whole_seconds

# The fourteen raw fields kept for analysis, in output order.
RAW_FIELDS = [
    "report_number", "report_date_time", "offense_date", "nibrs_crime_against_category",
    "offense_sub_category", "offense_category", "nibrs_offense_code",
    "nibrs_offense_code_description", "precinct", "sector", "beat", "neighborhood",
    "longitude", "latitude",
]
TIMESTAMP_FIELDS = ["report_date_time", "offense_date"]

CLEAN_COLUMNS = rename_columns(RAW_FIELDS)

CLEAN_SCHEMA = (
    "report_number string, report_date_time timestamp_ntz, offense_date timestamp_ntz, "
    "crime_against_category string, offense_sub_category string, offense_category string, "
    "offense_code string, offense_code_description string, precinct string, sector string, "
    "beat string, neighborhood string, longitude double, latitude double"
)

# Cleaning constants: the placeholder text, masked latitude texts and the
# category that marks a record as not a crime.
PLACEHOLDER = "-"
MASKED_LATITUDES = ["REDACTED", "-1.0"]
NOT_A_CRIME = "NOT_A_CRIME"

# A plain decimal number, optionally with an exponent; anything else
# (N/A, empty text, NaN, hex) is not a coordinate.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

TYPED_SCHEMA = (
    "report_number string, report_date_time timestamp_ntz, offense_date timestamp_ntz, "
    "nibrs_crime_against_category string, offense_sub_category string, offense_category string, "
    "nibrs_offense_code string, nibrs_offense_code_description string, precinct string, "
    "sector string, beat string, neighborhood string, longitude string, latitude string"
)


def field_value(record: Column, name: str) -> Column:
    """Value of field ``name`` matched after lower-casing the map's keys.

    The exact key is the fast path; only a record without it scans its keys.
    """
    folded = F.try_element_at(
        F.map_values(F.map_filter(record, lambda k, v: F.lower(k) == F.lit(name))), F.lit(1)
    )
    return F.when(F.map_contains_key(record, F.lit(name)), F.try_element_at(record, F.lit(name))).otherwise(folded)


def typed_incidents(store: DataFrame, record_col: str = "record", *kept: Column) -> DataFrame:
    """One row per record: the fourteen fields, timestamps parsed row by row, after any ``kept`` columns.

    The fields are produced by a one-element ``inline``: Catalyst keeps later
    filters above a generator, so each field is read from the map once per
    row, and that work stays wherever the input rows are (after any spread of
    a narrow scan), instead of being copied into every pushed-down predicate.
    """
    record = F.col(record_col)
    cols = []
    for name in RAW_FIELDS:
        value = field_value(record, name)
        if name in TIMESTAMP_FIELDS:
            value = parse_timestamp(value)
        cols.append(value.alias(name))
    return store.select(*kept, F.inline(F.array(F.struct(*cols))))


def coordinate(text: Column) -> Column:
    """Coordinate text to a double; text that is not a decimal number is null."""
    return F.when(text.rlike(DECIMAL_SHAPE), text.try_cast("double"))


def _has_place() -> Column:
    lon, lat = F.col("_lon"), F.col("_lat")
    not_masked = F.col("latitude").isNull() | ~F.col("latitude").isin(MASKED_LATITUDES)
    return not_masked & lon.isNotNull() & lat.isNotNull() & ~((lon == F.lit(0.0)) & (lat == F.lit(0.0)))


def _is_complete_crime() -> Column:
    complete = ~F.col("crime_against_category").eqNullSafe(F.lit(NOT_A_CRIME))
    for c in CLEAN_COLUMNS:
        if c not in ("longitude", "latitude"):
            complete = complete & F.col(c).isNotNull()
    return complete


def _survives() -> Column:
    """Row-local rules applied after duplicate removal and the placeholder screen."""
    return _has_place() & _is_complete_crime()


def _screened(typed: DataFrame) -> DataFrame:
    """Renamed, coordinates parsed, whole-row distinct, placeholder rows dropped (nulls pass).

    The parsed coordinates ride along as ``_lon``/``_lat``; they are functions
    of the coordinate text, so adding them does not change which rows are
    distinct, and every screen can run before the distinct's shuffle.
    """
    renamed = typed.toDF(*rename_columns(typed.columns))
    parsed = renamed.select(
        "*",
        F.inline(F.array(F.struct(
            coordinate(F.col("longitude")).alias("_lon"), coordinate(F.col("latitude")).alias("_lat"),
        ))),
    )
    return parsed.dropDuplicates().where(
        ~F.col("crime_against_category").eqNullSafe(F.lit(PLACEHOLDER))
        & ~F.col("precinct").eqNullSafe(F.lit(PLACEHOLDER))
    )


def _finish(rows: DataFrame) -> DataFrame:
    return rows.select(
        *[
            F.col("_lon").alias("longitude", metadata=srid_tag(WGS84_SRID)) if c == "longitude"
            else F.col("_lat").alias("latitude", metadata=srid_tag(WGS84_SRID)) if c == "latitude"
            else whole_seconds(F.col("offense_date")).alias("offense_date") if c == "offense_date"
            else F.col(c)
            for c in CLEAN_COLUMNS
        ]
    )


def clean_incidents(typed: DataFrame) -> DataFrame:
    """The analysis table: one row per surviving incident, fourteen clean columns."""
    screened = _screened(typed)
    return _finish(screened.where(_survives()))


def unplaced_incidents(typed: DataFrame) -> DataFrame:
    """Incidents that cleaning drops only because their coordinates are masked, missing, not numbers or both zero."""
    return _finish(_screened(typed).where(_is_complete_crime() & ~F.coalesce(_has_place(), F.lit(False))))


def category_audit(typed: DataFrame) -> DataFrame:
    """Rows per crime-against category before the coordinate and null screens, and after cleaning."""
    screened = _screened(typed)
    return (
        screened.where(F.col("crime_against_category").isNotNull())
        .groupBy(F.col("crime_against_category").alias("category"))
        .agg(
            F.count("*").alias("before_count"),
            F.count_if(_survives()).alias("after_count"),
        )
    )


def duplicate_report(typed: DataFrame) -> DataFrame:
    """One row: typed rows, distinct whole rows (null equals null), repeats, and the flag.

    Grouping by every column treats nulls as equal, unlike ``count(DISTINCT)``;
    the per-row-group counts combine map-side before the shuffle.
    """
    groups = typed.groupBy(*typed.columns).agg(F.count("*").alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("typed_rows"),
        F.count("*").cast("bigint").alias("distinct_rows"),
    ).select(
        "typed_rows", "distinct_rows",
        (F.col("typed_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        (F.col("typed_rows") > F.col("distinct_rows")).alias("had_duplicates"),
    )


def raw_offense_dates(store: DataFrame) -> DataFrame:
    """Store key and raw offense-date text, for rows where the text is present and not null."""
    raw = F.col("record")["offense_date"]
    return store.select("report_number", raw.alias("raw_text")).where(F.col("raw_text").isNotNull())


def datetime_repair(store: DataFrame) -> DataFrame:
    """Raw offense-date text and its ISO repair (null when neither valid nor repairable)."""
    return raw_offense_dates(store).withColumn("repaired", repair_datetime(F.col("raw_text")))


def datetime_validity(store: DataFrame) -> DataFrame:
    """One row: raw offense-date texts that are valid or repairable, and those that are not."""
    ok = repair_datetime(F.col("raw_text")).isNotNull()
    return raw_offense_dates(store).agg(
        F.count_if(ok).cast("bigint").alias("valid_count"),
        F.count_if(~ok).cast("bigint").alias("invalid_count"),
    )


def normalize_column_names(store: DataFrame) -> DataFrame:
    """Every distinct raw field name in the store with its clean column name."""
    names = store.select(F.explode(F.map_keys("record")).alias("raw_name")).distinct()
    return names.withColumn("clean_name", normalize_name_column(F.col("raw_name")))
