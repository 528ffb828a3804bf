"""Long tables that gather the results of a whole run: the dashboard's counts and the daily jobs' figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.operators.dashboard import ALL_VALUES, FacetSelection
from incidentlens.operators.profile import table_profile
from incidentlens.operators.spatial import zone_geometry
from incidentlens.plans.dashboard import dashboard_tables
from incidentlens.plans.enrichment import EnrichmentJobResult
from incidentlens.plans.ingestion import IngestionJobResult
from incidentlens.session import written
from incidentlens.sources.csv import export_filtered

# Tables of a refresh that are more than counts, each written to a folder of its name.
WRITTEN = ["facet_options", "rolling_daily_average", "date_extent", "delay_histogram", "delay_stats", "choropleth_classes", "marker_points"]


def refresh_dashboard(joined: DataFrame, zones: DataFrame, folder: str, selection: FacetSelection = ALL_VALUES) -> DataFrame:
    """Writes every dashboard table below the new ``folder`` and returns all counts as one table.

    ``joined`` should be a stored table. Its counts come from one pass over it.
    """
    refresh = dashboard_tables(joined, zones, selection)
    for name in WRITTEN:
        refresh.tables[name].write.parquet(f"{folder}/{name}")
    export_filtered(refresh.tables["export"], f"{folder}/filtered_csv")
    nothing = F.lit(None).cast("string")
    found = {
        "faceted_total": [nothing, nothing],
        "top_neighborhoods": [F.col("neighborhood"), nothing],
        "zone_totals_filled": [F.col("zone_id").cast("string"), nothing],
    }
    others = refresh.counts.where(~F.col("dataset").isin("faceted_total", "neighborhood_counts", "zone_totals"))
    parts = [refresh.tables[name].select(F.lit(name).alias("dataset"), first.alias("label_1"), second.alias("label_2"), "incident_count")
             for name, (first, second) in found.items()]
    return written(reduce(DataFrame.unionByName, parts, others), f"{folder}/counts")


def _figures(rows: DataFrame, stage: Column, metrics: dict[str, Column], label: Column | None = None) -> DataFrame:
    """One row per metric of every input row."""
    entries = [F.struct(F.lit(m).alias("metric"), value.cast("string").alias("value")) for m, value in metrics.items()]
    return rows.select(stage.alias("stage"), (F.lit("") if label is None else label).alias("label"), F.explode(F.array(*entries)).alias("e")
                       ).select("stage", "e.metric", "label", "e.value")


def daily_run_report(ingestion: IngestionJobResult, enrichment: EnrichmentJobResult, zones: DataFrame, path: str) -> DataFrame:
    """Every figure that the two daily jobs report, as (stage, metric, label, value), written to the new folder ``path``."""
    def columns(*names: str) -> dict[str, Column]:
        return {n: F.col(n) for n in names}

    later = table_profile({"zones": zone_geometry(zones), "joined": enrichment.joined})
    profile = ingestion.cleaning.profile.where(F.col("stage") != "store").unionByName(later)
    parts = [
        _figures(ingestion.ingest.stats, F.lit("ingest"), columns("new_records", "start_date", "end_date")),
        _figures(profile, F.col("stage"), columns("row_count", "column_count") | {"columns": F.array_join("columns", ", ")}),
        _figures(ingestion.cleaning.duplicates, F.lit("clean"), columns("duplicate_rows")),
        _figures(ingestion.cleaning.datetimes, F.lit("clean"), columns("valid_count", "invalid_count")),
        _figures(ingestion.cleaning.categories, F.lit("clean"), columns("before_count", "after_count"), F.col("category")),
        _figures(enrichment.match_stats, F.lit("joined"), columns("matched_rows")),
    ]
    return written(reduce(DataFrame.unionByName, parts), path)
