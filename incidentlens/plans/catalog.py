"""Every dataset of the two daily jobs and the dashboard, run over a folder of Parquet tables.

Each function takes a session and the folder holding ``feed_records``,
``incident_store`` and ``zones`` (one Parquet table each) and returns a
DataFrame. Functions that write (store versions, exports, published tables)
do so under a fresh folder below the session's ``spark.checkpoint.dir`` and
return what they read back.

The landed tables are a snapshot, so the incremental functions replay them
as of ``AS_OF_DATE`` unless called with another ``today``. The SQL
publishing functions default to an embedded in-memory database that lives
inside the driver's JVM, which only suits a local session; pass ``jdbc_url``
to publish to a real database.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.geometry import geojson_coordinates, point_to_wkt
from incidentlens.operators import changes, cleaning, dashboard, delays, ingest, labels, profile, spatial, tiles, trends, wide
from incidentlens.operators.upsert import collapsed_offenses as collapsed_offense_report
from incidentlens.plans import enrichment as enrichment_plan
from incidentlens.plans import ingestion as ingestion_plan
from incidentlens.plans import reports
from incidentlens.session import new_work_dir, stored
from incidentlens.sources import csv as csv_sink
from incidentlens.sources import feed as feed_source
from incidentlens.sources import jdbc, zones as zone_store
from incidentlens.sources.keyed_store import merge_into_store, read_store_version
from incidentlens.sources.store import store_view
from incidentlens.sources.tables import (
    FEED_TABLE, PAGES_TABLE, ZONE_FILES_TABLE, one_path_pattern, read_feed, read_store, read_table, read_zones, table_path,
)
from incidentlens.streaming import ingest as streaming
from incidentlens.streaming import zone_counts as zone_counts_stream

# The date the landed snapshot is replayed at by default.
AS_OF_DATE = dt.date(2026, 1, 31)

# Dates on which the successive runs replay it.
RUN_DATES = (dt.date(2025, 11, 5), dt.date(2025, 11, 6), dt.date(2025, 12, 1), AS_OF_DATE)

# The dashboard selection refreshed by default.
TWO_PRECINCTS = dashboard.FacetSelection(precinct=["NORTH", "WEST"])

# Date that the late-report estimate looks back from by default.
NOWCAST_DATE = dt.date(2025, 10, 20)

# Lookback window of the lookback variant of the incremental ingest, in days.
LOOKBACK_DAYS = 30

# Embedded database used when no JDBC URL is given (single JVM only).
EMBEDDED_DB_URL = "jdbc:derby:memory:incidentlens;create=true"
EMBEDDED_DB_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


# Shared stages -----------------------------------------------------------------

def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed_incidents(read_store(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_incidents(_typed(spark, data_dir))


def _geometry(spark: SparkSession, data_dir: str, check_not_empty: bool = True) -> DataFrame:
    return spatial.zone_geometry(read_zones(spark, data_dir), check_not_empty)


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALL: every clean incident joined to its zones (the join itself fails on an empty zone set)."""
    return spatial.zone_join(_clean(spark, data_dir), _geometry(spark, data_dir, check_not_empty=False))


def _faceted(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.faceted(_joined(spark, data_dir))


def _recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.recent_incidents(_joined(spark, data_dir))


# Feed and store -----------------------------------------------------------------

def feed_scan(spark: SparkSession, data_dir: str, start: dt.date = feed_source.DEFAULT_START,
              end: dt.date = AS_OF_DATE) -> DataFrame:
    """Mergeable landed records, one per seq, whose page day lies in the range."""
    return feed_source.feed_scan(read_feed(spark, data_dir), start, end)


def skipped_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows the merge cannot use, one per seq, with the reason."""
    return feed_source.skipped_feed_records(read_feed(spark, data_dir))


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store merged with every mergeable landed record, written as a new version."""
    root = new_work_dir(spark, "store")
    merge_into_store(stored(feed_source.feed_records(read_feed(spark, data_dir)), "updates"), root, read_store(spark, data_dir))
    return store_view(read_store_version(spark, root))


def ingest_cursor(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE) -> DataFrame:
    """The first offense day the next incremental run fetches, and whether it is due."""
    return ingest.ingest_cursor(read_store(spark, data_dir), today)


def ingest_stats(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE,
                 lookback_days: int = 0) -> DataFrame:
    """New report numbers an incremental run adds, with the run's day range."""
    store = read_store(spark, data_dir)
    start = ingest.run_start(store, today, lookback_days)
    return ingest.ingest_stats(store, read_feed(spark, data_dir), start, today)


def ingest_stats_by_day(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE,
                        lookback_days: int = 0) -> DataFrame:
    """Per day of an incremental run: landed records, page requests and first-added keys."""
    store = read_store(spark, data_dir)
    start = ingest.run_start(store, today, lookback_days)
    return ingest.ingest_stats_by_day(store, read_feed(spark, data_dir), start, today)


def missed_late_records(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE) -> DataFrame:
    """Landed records whose page day precedes the cursor, which a run without lookback never fetches."""
    store = read_store(spark, data_dir)
    return ingest.missed_late_records(store, read_feed(spark, data_dir), ingest.cursor_value(store, today))


def late_arrival_profile(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE) -> DataFrame:
    """Landed records per landing lag in days, and those a run without lookback misses."""
    store = read_store(spark, data_dir)
    return ingest.late_arrival_profile(store, read_feed(spark, data_dir), ingest.cursor_value(store, today))


def collapsed_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that merged several distinct offenses into one stored record."""
    store = read_store(spark, data_dir)
    updates = feed_source.feed_records(read_feed(spark, data_dir))
    return collapsed_offense_report(store, updates)


def incremental_ingest(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE,
                       lookback_days: int = 0) -> DataFrame:
    """The store after an incremental run from the cursor to ``today``."""
    run = ingestion_plan.incremental_ingest(
        read_store(spark, data_dir), read_feed(spark, data_dir), new_work_dir(spark, "store"), today, lookback_days,
    )
    return store_view(run.store)


def incremental_ingest_lookback(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE,
                                lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The store after an incremental run that rereads ``lookback_days`` before the cursor."""
    return incremental_ingest(spark, data_dir, today, lookback_days)


def initial_backfill(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE) -> DataFrame:
    """The store after a first run into an empty store."""
    run = ingestion_plan.initial_backfill(read_feed(spark, data_dir), new_work_dir(spark, "store"), today)
    return store_view(run.store)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store kept merged by the landing stream, after it has caught up."""
    work = new_work_dir(spark, "stream")
    return streaming.run_until_caught_up(
        spark, one_path_pattern(table_path(data_dir, FEED_TABLE)), f"{work}/store", f"{work}/checkpoint",
        base_store=read_store(spark, data_dir),
    )


def successive_ingests(spark: SparkSession, data_dir: str, run_dates: Sequence[dt.date] = RUN_DATES) -> DataFrame:
    """The store after incremental runs on several dates, each over what had landed by then."""
    runs = ingestion_plan.successive_ingests(
        read_store(spark, data_dir), read_feed(spark, data_dir), new_work_dir(spark, "store"), run_dates)
    return store_view(runs[-1].store)


def paged_ingest(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE) -> DataFrame:
    """Each report number with its record after a run over saved answers of the paged feed."""
    pages = read_table(spark, data_dir, PAGES_TABLE)
    run = ingestion_plan.paged_ingest(read_store(spark, data_dir), pages, new_work_dir(spark, "store"), today)
    return run.store.select("report_number", "record")


def clean_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that merging the landed feed adds, changes or removes."""
    updates = stored(feed_source.feed_records(read_feed(spark, data_dir)), "updates")
    before, after = changes.touched_records(read_store(spark, data_dir), updates)
    return changes.row_changes(*(cleaning.clean_incidents(cleaning.typed_incidents(rows)) for rows in (before, after)))


def live_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents per zone and crime-against category, kept by the landing stream, after it has caught up."""
    work = new_work_dir(spark, "zone-counts")
    return zone_counts_stream.run_until_caught_up(
        spark, one_path_pattern(table_path(data_dir, FEED_TABLE)), read_store(spark, data_dir), _geometry(spark, data_dir),
        f"{work}/store", f"{work}/counts", f"{work}/checkpoint",
    )


# Typing, cleaning and quality ------------------------------------------------------

def typed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen analysis fields of every stored record, timestamps parsed row by row."""
    return _typed(spark, data_dir)


def full_store_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each column of the wide store table is filled, once the table is written."""
    return wide.fill_report(stored(wide.wide_store(read_store(spark, data_dir)), "wide-store"))


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned analysis table, written with the reports on its quality beside it."""
    return ingestion_plan.clean_store(read_store(spark, data_dir), f"{new_work_dir(spark, 'cleaning')}/clean").clean


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats among the typed landed records, keyless ones included."""
    parsed = feed_source.with_parsed(read_feed(spark, data_dir)).where(F.col("record").isNotNull())
    return cleaning.duplicate_report(cleaning.typed_incidents(parsed))


def category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per crime-against category before the coordinate and null screens, and after cleaning."""
    return cleaning.category_audit(_typed(spark, data_dir))


def datetime_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored offense-date texts that are valid or repairable, against those that are not."""
    return cleaning.datetime_validity(read_store(spark, data_dir))


def datetime_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored offense-date text and its ISO repair."""
    return cleaning.datetime_repair(read_store(spark, data_dir))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw field name in the store with its clean column name."""
    return cleaning.normalize_column_names(read_store(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the typed, clean, zone and joined stages."""
    typed = _typed(spark, data_dir)
    clean = cleaning.clean_incidents(typed)
    geometry = _geometry(spark, data_dir)
    return profile.table_profile({
        "typed": typed, "clean": clean, "zones": geometry, "joined": spatial.zone_join(clean, geometry),
    })


def stage_preview(spark: SparkSession, data_dir: str, stage: str = "clean", n: int = profile.PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of a stage in key order, numbered."""
    stages = {"typed": _typed, "clean": _clean, "joined": _joined}
    return profile.stage_preview(stages[stage](spark, data_dir), n)


def report_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean incident's reporting delay in whole days."""
    return delays.delay_report(_clean(spark, data_dir))


def point_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean incident's point as WKT text."""
    return _clean(spark, data_dir).select(
        "report_number",
        point_to_wkt(F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y"))).alias("wkt"),
    )


# Zones and the spatial join ---------------------------------------------------------

def zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones as uniform multipolygons with part, ring and vertex counts; fails without zones."""
    return _geometry(spark, data_dir)


def zone_store_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone store after replacing it with every zone, read back."""
    path = f"{new_work_dir(spark, 'zones')}/zones"
    zone_store.replace_zone_store(read_zones(spark, data_dir), path)
    return zone_store.read_zone_store(spark, path)


def zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean incident with each zone strictly containing it, or one row with no zone."""
    return _joined(spark, data_dir)


def join_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows, rows with a zone, incidents, and incidents in no zone."""
    return spatial.join_match_stats(_joined(spark, data_dir))


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All joined rows per zone name."""
    return spatial.zone_totals(_joined(spark, data_dir))


def zone_totals_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone with its total, zero when it has none."""
    return spatial.zone_totals_filled(read_zones(spark, data_dir), spatial.zone_totals(_joined(spark, data_dir)))


def choropleth_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone's equal-width class (1 to 6) of its total count."""
    return spatial.choropleth_classes(zone_totals_filled(spark, data_dir))


def _new_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = zone_store.geojson_zones(read_table(spark, data_dir, ZONE_FILES_TABLE))
    spatial.require_zones(zones)
    return zones


def zone_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zones of every GeoJSON zone file, geometries as uniform multipolygons."""
    coordinates = geojson_coordinates(F.col("geometry_type"), F.col("geometry"))
    return _new_zones(spark, data_dir).withColumn("coordinates", coordinates).drop("geometry")


def rezoning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents per pair of a current zone and a zone of the newest zone file."""
    zones = _new_zones(spark, data_dir)
    newest = zones.where(F.col("file_id") == zones.agg(F.max("file_id")).first()[0])
    return spatial.zone_moves(_clean(spark, data_dir), _geometry(spark, data_dir), spatial.zone_geometry(newest))


# Dashboard ------------------------------------------------------------------------

def faceted_total(spark: SparkSession, data_dir: str,
                  selection: dashboard.FacetSelection = dashboard.ALL_VALUES) -> DataFrame:
    """Joined rows passing the six facet selections."""
    return dashboard.faceted_total(dashboard.faceted(_joined(spark, data_dir), selection))


def facet_options(spark: SparkSession, data_dir: str,
                  selection: dashboard.FacetSelection = dashboard.ALL_VALUES) -> DataFrame:
    """The options of each facet, narrowed by the selections before it."""
    return dashboard.facet_options(_joined(spark, data_dir), selection)


def crime_against_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faceted rows per crime-against category, with shares."""
    return dashboard.crime_against_share(_faceted(spark, data_dir))


def offense_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faceted rows per offense category, with shares."""
    return dashboard.offense_category_share(_faceted(spark, data_dir))


def ordered_counts(spark: SparkSession, data_dir: str, field: str = "offense_category",
                   order: str = "count") -> DataFrame:
    """Frequency table of one field with a position by count or by label."""
    return dashboard.ordered_counts(_faceted(spark, data_dir), field, order)


def recent_incidents(spark: SparkSession, data_dir: str,
                     selection: dashboard.FacetSelection = dashboard.ALL_VALUES) -> DataFrame:
    """Faceted rows whose offense and report both fall in the recent years."""
    return dashboard.recent_incidents(_joined(spark, data_dir), selection)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent rows per day, by offense date and by report date."""
    return dashboard.daily_counts(_recent(spark, data_dir))


def rolling_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily series with the mean of the current and six previous day rows."""
    return dashboard.rolling_daily_average(dashboard.daily_counts(_recent(spark, data_dir)))


def date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first and last day of either daily series."""
    return dashboard.date_extent(_recent(spark, data_dir))


def daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent rows per offense day and crime-against category."""
    return dashboard.daily_category_counts(_recent(spark, data_dir))


def hourly_subcategory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent rows per offense hour and sub-category."""
    return dashboard.hourly_subcategory_counts(_recent(spark, data_dir))


def subcategory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent rows per sub-category, numbered by label."""
    return dashboard.subcategory_counts(_recent(spark, data_dir))


def description_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent rows per offense description, numbered by label."""
    return dashboard.description_counts(_recent(spark, data_dir))


def zone_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent rows per zone and crime-against category."""
    return dashboard.zone_category_counts(_recent(spark, data_dir))


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent rows per zone."""
    return dashboard.zone_counts(_recent(spark, data_dir))


def reporting_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent rows per reporting area."""
    return dashboard.reporting_area_counts(_recent(spark, data_dir))


def top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen feed neighbourhoods with most recent rows."""
    return dashboard.top_neighborhoods(_recent(spark, data_dir))


def marker_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map marker per recent row: position, colour and label."""
    return dashboard.marker_points(_recent(spark, data_dir))


def delay_frequency(spark: SparkSession, data_dir: str, width: int = 1) -> DataFrame:
    """Recent rows with a 0-60 day delay, per delay bin."""
    return delays.delay_frequency(_recent(spark, data_dir), width)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of the 0-60 day delays, with density."""
    return delays.delay_histogram(_recent(spark, data_dir))


def delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and exact median of the 0-60 day delays."""
    return delays.delay_stats(_recent(spark, data_dir))


def zone_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and exact median of the 0-60 day delays per zone."""
    return delays.zone_delay_stats(_recent(spark, data_dir))


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of the 0-60 day delays."""
    return delays.delay_quantiles_approx(_recent(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str,
                      selection: dashboard.FacetSelection = TWO_PRECINCTS) -> DataFrame:
    """Every count of the dashboard for one selection; its other tables are written beside them."""
    return reports.refresh_dashboard(stored(_joined(spark, data_dir), "joined"), read_zones(spark, data_dir),
                                     new_work_dir(spark, "dashboard"), selection)


# Estimates, alerts and map tiles ----------------------------------------------------

def report_nowcast(spark: SparkSession, data_dir: str, as_of: dt.date = NOWCAST_DATE) -> DataFrame:
    """The latest days' incidents as reported by ``as_of``, and as expected once all reports are in."""
    return trends.report_nowcast(_clean(spark, data_dir), as_of)


def surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with far more incidents of a category in a zone than in the four weeks before."""
    return trends.surge_days(_recent(spark, data_dir))


def zone_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's incidents, with its share of those that have no usable place."""
    typed = _typed(spark, data_dir)
    return trends.zone_estimates(read_zones(spark, data_dir), stored(_joined(spark, data_dir), "joined"), cleaning.unplaced_incidents(typed))


def unified_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label of each spelling in the clean table, which is written with every spelling replaced."""
    clean = stored(_clean(spark, data_dir), "clean")
    spellings = stored(labels.unified_labels(clean), "spellings")
    stored(labels.with_unified_labels(clean, spellings), "unified-clean")
    return spellings


def marker_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent incidents' markers merged into small squares for every zoom level, written by tile."""
    path = f"{new_work_dir(spark, 'tiles')}/squares"
    tiles.write_tiles(tiles.marker_tiles(marker_points(spark, data_dir)), path)
    return spark.read.parquet(path).select(*tiles.COLUMNS)


# Exports and published tables ---------------------------------------------------------

def export_filtered(spark: SparkSession, data_dir: str,
                    selection: dashboard.FacetSelection = dashboard.ALL_VALUES) -> DataFrame:
    """The recent rows with their delays, written as CSV and read back."""
    path = f"{new_work_dir(spark, 'export')}/filtered_csv"
    rows = delays.with_report_delay(dashboard.recent_incidents(_joined(spark, data_dir), selection))
    csv_sink.export_filtered(rows, path)
    return csv_sink.read_export(spark, path)


def joined_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined table written as CSV with WKT points and read back."""
    path = f"{new_work_dir(spark, 'export')}/joined_csv"
    csv_sink.write_joined_csv(_joined(spark, data_dir), path)
    return csv_sink.read_joined_csv(spark, path)


def publish_clean(spark: SparkSession, data_dir: str, jdbc_url: str = EMBEDDED_DB_URL,
                  table: str = "clean_incidents", jdbc_driver: str | None = EMBEDDED_DB_DRIVER) -> DataFrame:
    """The clean table published to a SQL database and read back."""
    jdbc.publish_table(stored(_clean(spark, data_dir), "clean"), jdbc_url, table, driver=jdbc_driver)
    return ingestion_plan.conform_clean(jdbc.read_published(spark, jdbc_url, table, driver=jdbc_driver, split_by="offense_date"))


def publish_joined(spark: SparkSession, data_dir: str, jdbc_url: str = EMBEDDED_DB_URL,
                   table: str = "joined_incidents", jdbc_driver: str | None = EMBEDDED_DB_DRIVER) -> DataFrame:
    """The joined table published to a SQL database with WKT points and read back."""
    return enrichment_plan.publish_joined(stored(_joined(spark, data_dir), "joined"), jdbc_url, table, jdbc_driver).rows


# The two daily jobs ------------------------------------------------------------------

def _run_ingestion_job(spark: SparkSession, data_dir: str, today: dt.date, jdbc_url: str | None = None,
                       jdbc_driver: str | None = None) -> ingestion_plan.IngestionJobResult:
    work = new_work_dir(spark, "ingestion")
    return ingestion_plan.ingestion_job(
        read_store(spark, data_dir), read_feed(spark, data_dir), f"{work}/store", today,
        clean_path=f"{work}/clean", jdbc_url=jdbc_url, jdbc_driver=jdbc_driver,
    )


def ingestion_job(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE,
                  jdbc_url: str = EMBEDDED_DB_URL, jdbc_driver: str | None = EMBEDDED_DB_DRIVER) -> DataFrame:
    """The published clean table after a daily ingestion run."""
    return _run_ingestion_job(spark, data_dir, today, jdbc_url, jdbc_driver).published


def enrichment_job(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE,
                   jdbc_url: str = EMBEDDED_DB_URL, jdbc_driver: str | None = EMBEDDED_DB_DRIVER) -> DataFrame:
    """The joined table of a daily enrichment run over the clean table the ingestion run wrote."""
    clean = _run_ingestion_job(spark, data_dir, today).clean
    result = enrichment_plan.enrichment_job(
        clean, read_zones(spark, data_dir), new_work_dir(spark, "enrichment"),
        jdbc_url=jdbc_url, jdbc_driver=jdbc_driver,
    )
    return result.joined


def daily_run_report(spark: SparkSession, data_dir: str, today: dt.date = AS_OF_DATE,
                     jdbc_url: str = EMBEDDED_DB_URL, jdbc_driver: str | None = EMBEDDED_DB_DRIVER) -> DataFrame:
    """Every figure that a run of both daily jobs reports."""
    ingestion = _run_ingestion_job(spark, data_dir, today, jdbc_url, jdbc_driver)
    work, zones = new_work_dir(spark, "enrichment"), read_zones(spark, data_dir)
    enrichment = enrichment_plan.enrichment_job(ingestion.clean, zones, work, jdbc_url=jdbc_url, jdbc_driver=jdbc_driver)
    return reports.daily_run_report(ingestion, enrichment, zones, f"{work}/report")
