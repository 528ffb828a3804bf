"""Dashboard datasets over the joined incident table.

Three row sets feed the dashboard:

* ALL: every zone_join row (an incident in two zones is two rows).
* FACETED: ALL after six facet selections (offense year, month and day of
  month, feed neighbourhood, offense sub-category, precinct).
* RECENT: FACETED rows whose offense and report timestamps both fall in
  ``MIN_YEAR`` or later.

A selection is ``None`` for "all" (every non-null value passes) or a list of
values; an empty list passes nothing. Text matches exactly.

Every count is a grouped aggregate that combines map-side, so a label that
holds a large share of the rows reaches the shuffle as one partial row per
task. Positions and ranks are numbered over the already-aggregated frequency
tables, whose size is the number of distinct labels, never over incident rows.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.functions.markers import category_color, marker_label
from incidentlens.functions.timestamps import report_delay_days

# RECENT keeps incidents whose offense and report both fall in this year or later.
MIN_YEAR = 2025

# How many feed neighbourhoods the top table shows.
TOP_NEIGHBORHOODS = 15

# The six facets in cascade order: name, expression over the joined rows, numeric or not.
FACETS = [
    ("year", lambda: F.year("offense_date"), True),
    ("month", lambda: F.month("offense_date"), True),
    ("day", lambda: F.dayofmonth("offense_date"), True),
    ("neighborhood", lambda: F.col("neighborhood"), False),
    ("offense_sub_category", lambda: F.col("offense_sub_category"), False),
    ("precinct", lambda: F.col("precinct"), False),
]


@dataclass(frozen=True)
class FacetSelection:
    """The six dashboard selections; ``None`` means all values, ``[]`` means none."""

    year: Sequence[int] | None = None
    month: Sequence[int] | None = None
    day: Sequence[int] | None = None
    neighborhood: Sequence[str] | None = None
    offense_sub_category: Sequence[str] | None = None
    precinct: Sequence[str] | None = None

    def values(self) -> list:
        return [getattr(self, f.name) for f in fields(self)]


ALL_VALUES = FacetSelection()


def _passes(value: Column, selected) -> Column:
    if selected is None:
        return value.isNotNull()
    selected = list(selected)
    if not selected:
        return F.lit(False)
    return F.coalesce(value.isin(selected), F.lit(False))


def facet_predicates(selection: FacetSelection = ALL_VALUES) -> list[Column]:
    """One predicate per facet, in cascade order."""
    return [_passes(expr(), chosen) for (_, expr, _), chosen in zip(FACETS, selection.values())]


def faceted(joined: DataFrame, selection: FacetSelection = ALL_VALUES) -> DataFrame:
    """FACETED: the joined rows that pass all six facets."""
    cond = F.lit(True)
    for p in facet_predicates(selection):
        cond = cond & p
    return joined.where(cond)


def _is_recent(min_year: int) -> Column:
    # Text cast straight to a zone-less timestamp: no session or process time zone applies.
    start = F.lit(f"{min_year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col("offense_date") >= start) & (F.col("report_date_time") >= start)


def recent(rows: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Rows whose offense and report timestamps are both in ``min_year`` or later.

    Written as range comparisons on the raw columns so that, over a stored
    table, the bounds can reach the scan.
    """
    return rows.where(_is_recent(min_year))


def recent_incidents(joined: DataFrame, selection: FacetSelection = ALL_VALUES,
                     min_year: int = MIN_YEAR) -> DataFrame:
    """RECENT: FACETED restricted to recent offenses and reports."""
    return recent(faceted(joined, selection), min_year)


def faceted_total(rows: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return rows.agg(F.count("*").cast("bigint").alias("incident_count"))


def facet_options(joined: DataFrame, selection: FacetSelection = ALL_VALUES) -> DataFrame:
    """The options each facet offers, narrowed by the selections of the facets before it.

    One pass over the rows: each row emits (facet, value) for every facet whose
    earlier facets it passes; the pairs are de-duplicated map-side first.
    """
    preds = facet_predicates(selection)
    entries = []
    reached = F.lit(True)
    for i, (name, expr, numeric) in enumerate(FACETS):
        value = expr()
        entry = F.struct(
            F.lit(name).alias("facet"),
            value.cast("string").alias("value"),
            (value.cast("bigint") if numeric else F.lit(None).cast("bigint")).alias("number"),
        )
        entries.append(F.when(reached & value.isNotNull(), entry))
        reached = reached & preds[i]
    options = (
        joined.select(F.explode(F.array(*entries)).alias("o"))
        .where(F.col("o").isNotNull())
        .select("o.*")
        .distinct()
    )
    order = Window.partitionBy("facet").orderBy(F.col("number").asc_nulls_last(), F.col("value"))
    return options.select("facet", "value", F.row_number().over(order).cast("int").alias("position"))


def category_share(rows: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (nulls left out) and each value's share of all rows."""
    counts = rows.groupBy(column).agg(F.count("*").alias("incident_count"))
    # The total spans every row, null labels included, before those are dropped.
    with_total = counts.withColumn("total", F.sum("incident_count").over(Window.partitionBy()))
    return with_total.where(F.col(column).isNotNull()).select(
        column,
        F.col("incident_count").cast("bigint"),
        (F.col("incident_count") / F.col("total")).cast("double").alias("share"),
    )


def crime_against_share(rows: DataFrame) -> DataFrame:
    return category_share(rows, "crime_against_category")


def offense_category_share(rows: DataFrame) -> DataFrame:
    return category_share(rows, "offense_category")


def ordered_counts(rows: DataFrame, field: str = "offense_category", order: str = "count",
                   name: str = "value") -> DataFrame:
    """Frequency table of ``field`` with a position: by descending count (ties by label) or by label."""
    counts = (
        rows.where(F.col(field).isNotNull())
        .groupBy(F.col(field).alias(name)).agg(F.count("*").cast("bigint").alias("incident_count"))
    )
    if order == "count":
        w = Window.orderBy(F.col("incident_count").desc(), F.col(name))
    elif order == "label":
        w = Window.orderBy(F.col(name))
    else:
        raise ValueError(f"order must be 'count' or 'label', not {order!r}")
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def subcategory_counts(rows: DataFrame) -> DataFrame:
    return ordered_counts(rows, "offense_sub_category", "label", name="offense_sub_category")


def description_counts(rows: DataFrame) -> DataFrame:
    return ordered_counts(rows, "offense_code_description", "label", name="offense_code_description")


def daily_counts(rows: DataFrame) -> DataFrame:
    """Rows per (series, day): 'offense' by offense date, 'report' by report date.

    One pass: each row emits both (series, day) pairs.
    """
    pairs = F.array(
        F.struct(F.lit("offense").alias("series"), F.to_date("offense_date").alias("day")),
        F.struct(F.lit("report").alias("series"), F.to_date("report_date_time").alias("day")),
    )
    return (
        rows.select(F.explode(pairs).alias("p")).select("p.*")
        .where(F.col("day").isNotNull())
        .groupBy("series", "day").agg(F.count("*").cast("bigint").alias("incident_count"))
    )


def rolling_daily_average(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Mean of each day's count and the up to ``rows - 1`` previous day rows of its series."""
    w = Window.partitionBy("series").orderBy("day").rowsBetween(-(rows - 1), 0)
    return daily.select(
        "series", "day", "incident_count",
        F.avg("incident_count").over(w).cast("double").alias("rolling_avg"),
    )


def date_extent(rows: DataFrame) -> DataFrame:
    """One row: the earliest and latest day of either daily series."""
    return rows.agg(
        F.least(F.min(F.to_date("offense_date")), F.min(F.to_date("report_date_time"))).alias("first_day"),
        F.greatest(F.max(F.to_date("offense_date")), F.max(F.to_date("report_date_time"))).alias("last_day"),
    )


def daily_category_counts(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("crime_against_category").isNotNull())
        .groupBy(F.to_date("offense_date").alias("day"), "crime_against_category")
        .agg(F.count("*").cast("bigint").alias("incident_count"))
        .where(F.col("day").isNotNull())
    )


def hourly_subcategory_counts(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("offense_sub_category").isNotNull() & F.col("offense_date").isNotNull())
        .groupBy(F.hour("offense_date").cast("int").alias("hour"), "offense_sub_category")
        .agg(F.count("*").cast("bigint").alias("incident_count"))
    )


def _counts_by(rows: DataFrame, *keys: str) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return rows.where(cond).groupBy(*keys).agg(F.count("*").cast("bigint").alias("incident_count"))


def zone_category_counts(rows: DataFrame) -> DataFrame:
    return _counts_by(rows, "zone_name", "crime_against_category")


def zone_counts(rows: DataFrame) -> DataFrame:
    return _counts_by(rows, "zone_name")


def reporting_area_counts(rows: DataFrame) -> DataFrame:
    return _counts_by(rows, "area_name")


def top_neighborhoods(rows: DataFrame, k: int = TOP_NEIGHBORHOODS) -> DataFrame:
    """The ``k`` feed neighbourhood labels with most rows, ties by label; rank 1..k."""
    top = (
        _counts_by(rows, "neighborhood")
        .orderBy(F.col("incident_count").desc(), F.col("neighborhood"))
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("incident_count").desc(), F.col("neighborhood")))
    return top.withColumn("rank", rank.cast("int"))


def marker_points(rows: DataFrame) -> DataFrame:
    """One marker per row with both coordinates: position, colour and label text."""
    return rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "report_number", "zone_id", "latitude", "longitude",
        category_color(F.col("offense_category")).alias("color"),
        marker_label(F.col("zone_name"), F.col("offense_category"),
                     F.col("offense_code_description"), F.col("neighborhood")).alias("label"),
    )


def chart_counts(joined: DataFrame, selection: FacetSelection = ALL_VALUES, min_year: int = MIN_YEAR,
                 delays: tuple[int, int] = (0, 60)) -> DataFrame:
    """The counts of every chart from one pass over the joined rows: dataset, label_1, label_2, incident_count.

    Each row gives one entry to every chart it counts in. Equal entries are
    added up before the shuffle, which then carries a row per label and task
    however many incidents there are. Rows whose label is null are left out.
    """
    passed = F.lit(True)
    for p in facet_predicates(selection):
        passed = passed & p
    every, faceted_, recent_ = F.lit(True), F.col("_faceted"), F.col("_faceted") & F.col("_recent")
    offense_day, report_day = F.to_date("offense_date"), F.to_date("report_date_time")
    delay = report_delay_days(F.col("offense_date"), F.col("report_date_time"))
    charts = [
        ("faceted_total", faceted_),
        ("crime_against_share", faceted_, F.col("crime_against_category")),
        ("offense_category_share", faceted_, F.col("offense_category")),
        ("daily_counts", recent_, F.lit("offense"), offense_day),
        ("daily_counts", recent_, F.lit("report"), report_day),
        ("delay_frequency", recent_ & delay.between(*delays), delay),
        ("daily_category_counts", recent_, offense_day, F.col("crime_against_category")),
        ("hourly_subcategory_counts", recent_, F.hour("offense_date"), F.col("offense_sub_category")),
        ("zone_category_counts", recent_, F.col("zone_name"), F.col("crime_against_category")),
        ("subcategory_counts", recent_, F.col("offense_sub_category")),
        ("description_counts", recent_, F.col("offense_code_description")),
        ("zone_counts", recent_, F.col("zone_name")),
        ("reporting_area_counts", recent_, F.col("area_name")),
        ("neighborhood_counts", recent_, F.col("neighborhood")),
        ("zone_totals", every, F.col("zone_name")),
    ]
    entries = []
    for name, condition, *labels in charts:
        for label in labels:
            condition = condition & label.isNotNull()
        texts = [label.cast("string") for label in labels] + [F.lit(None).cast("string")] * (2 - len(labels))
        entries.append(F.when(condition, F.struct(F.lit(name).alias("dataset"), texts[0].alias("label_1"), texts[1].alias("label_2"))))
    flagged = joined.withColumns({"_faceted": passed, "_recent": F.coalesce(_is_recent(min_year), F.lit(False))})
    return (flagged.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).groupBy("e.dataset", "e.label_1", "e.label_2")
            .agg(F.count("*").cast("bigint").alias("incident_count")))
