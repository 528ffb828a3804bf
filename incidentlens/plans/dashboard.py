"""Every dashboard dataset for one set of facet selections.

All counts come from one pass over the joined table and are stored; charts that
are more than counts are derived from them where they can be. Only the option
lists, the markers and the export read the joined rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.operators import dashboard, delays, spatial
from incidentlens.session import stored

# The charts' key columns, as name and type, in the order of their labels.
KEYS = {
    "faceted_total": [],
    "crime_against_share": ["crime_against_category string"],
    "offense_category_share": ["offense_category string"],
    "daily_counts": ["series string", "day date"],
    "delay_frequency": ["bin_start bigint"],
    "daily_category_counts": ["day date", "crime_against_category string"],
    "hourly_subcategory_counts": ["hour int", "offense_sub_category string"],
    "zone_category_counts": ["zone_name string", "crime_against_category string"],
    "subcategory_counts": ["offense_sub_category string"],
    "description_counts": ["offense_code_description string"],
    "zone_counts": ["zone_name string"],
    "reporting_area_counts": ["area_name string"],
    "neighborhood_counts": ["neighborhood string"],
    "zone_totals": ["zone_name string"],
}


@dataclass
class DashboardTables:
    """The datasets by name, and the stored counts that most of them come from."""

    tables: dict[str, DataFrame]
    counts: DataFrame


def _numbered(counts: DataFrame, *order: str, name: str = "position") -> DataFrame:
    return counts.withColumn(name, F.row_number().over(Window.orderBy(*map(F.expr, order))).cast("int"))


def dashboard_tables(joined: DataFrame, zones: DataFrame,
                     selection: dashboard.FacetSelection = dashboard.ALL_VALUES) -> DashboardTables:
    """Named datasets over the ``joined`` table, which should be a stored one."""
    counts = stored(dashboard.chart_counts(joined, selection), "chart-counts")
    tables = {}
    for name, keys in KEYS.items():
        labels = [F.col(f"label_{n}").cast(key.split()[1]).alias(key.split()[0]) for n, key in enumerate(keys, 1)]
        tables[name] = counts.where(F.col("dataset") == name).select(*labels, "incident_count")
    total = tables["faceted_total"].agg(F.coalesce(F.sum("incident_count"), F.lit(0)).alias("incident_count"))
    every = total.first()["incident_count"]
    for name in ("crime_against_share", "offense_category_share"):
        tables[name] = tables[name].withColumn("share", F.col("incident_count") / F.lit(every))
    for name in ("subcategory_counts", "description_counts"):
        tables[name] = _numbered(tables[name], KEYS[name][0].split()[0])
    order = ["-incident_count", "neighborhood"]
    top = tables.pop("neighborhood_counts").orderBy(*map(F.expr, order)).limit(dashboard.TOP_NEIGHBORHOODS)
    daily, delay_counts = tables["daily_counts"], tables["delay_frequency"].toDF("delay", "n")
    recent = dashboard.recent_incidents(joined, selection)
    filled = spatial.zone_totals_filled(zones, tables["zone_totals"])
    tables |= {
        "faceted_total": total,
        "top_neighborhoods": _numbered(top, *order, name="rank"),
        "rolling_daily_average": dashboard.rolling_daily_average(daily),
        "date_extent": daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")),
        "delay_histogram": delays.histogram_of(delay_counts),
        "delay_stats": delays.stats_of(delay_counts),
        "zone_totals_filled": filled,
        "choropleth_classes": spatial.choropleth_classes(filled),
        "facet_options": dashboard.facet_options(joined, selection),
        "marker_points": dashboard.marker_points(recent),
        "export": delays.with_report_delay(recent),
    }
    return DashboardTables(tables, counts)
