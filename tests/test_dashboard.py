"""Dashboard datasets: facets, rankings, trends and delay distributions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from incidentlens.operators import dashboard, delays, spatial

JOINED_SCHEMA = (
    "report_number string, report_date_time timestamp_ntz, offense_date timestamp_ntz, "
    "crime_against_category string, offense_sub_category string, offense_category string, "
    "offense_code string, offense_code_description string, precinct string, sector string, beat string, "
    "neighborhood string, longitude double, latitude double, zone_id bigint, zone_name string, area_name string"
)


def row(n, offense, delay_hours=5, hood="A", sub="THEFT", precinct="N", zone=None, category="PROPERTY CRIME"):
    report = offense + dt.timedelta(hours=delay_hours)
    return (f"R{n}", report, offense, "PROPERTY", sub, category, "23H", "Theft", precinct, "N", "N1",
            hood, -100.5, 40.25, zone, None if zone is None else f"Z{zone}", None)


def frame(spark, rows):
    return spark.createDataFrame(rows, JOINED_SCHEMA)


def test_facets_cascade_and_empty_selection(spark):
    day = dt.datetime(2025, 5, 3, 10)
    rows = frame(spark, [
        row(1, day, hood="A", sub="S1"), row(2, day, hood="B", sub="S2"),
        row(3, dt.datetime(2024, 7, 9, 1), hood="A", sub="S3"),
    ])
    sel = dashboard.FacetSelection(year=[2025], neighborhood=["A"])
    opts = {(r.facet, r.value): r.position for r in dashboard.facet_options(rows, sel).collect()}
    assert opts[("year", "2024")] == 1 and opts[("year", "2025")] == 2
    assert ("day", "9") not in opts            # narrowed by the year selection
    assert ("neighborhood", "B") in opts       # a facet never narrows itself
    assert ("offense_sub_category", "S2") not in opts
    assert dashboard.faceted(rows, sel).count() == 1
    assert dashboard.faceted(rows, dashboard.FacetSelection(precinct=[])).count() == 0


def test_recent_requires_both_years(spark):
    rows = frame(spark, [
        row(1, dt.datetime(2025, 1, 1)), row(2, dt.datetime(2024, 12, 31, 23), delay_hours=2),
        row(3, dt.datetime(2024, 12, 31, 20), delay_hours=1),
    ])
    assert sorted(r.report_number for r in dashboard.recent(rows).collect()) == ["R1"]


def test_top_neighborhoods_breaks_ties_by_label(spark):
    day = dt.datetime(2025, 5, 3)
    labels = ["b", "a", "c", "a", "B", "DOWNTOWN ", "DOWNTOWN"] + [f"n{i:02d}" for i in range(20)]
    rows = frame(spark, [row(i, day, hood=h) for i, h in enumerate(labels)])
    top = dashboard.top_neighborhoods(rows).orderBy("rank").collect()
    assert len(top) == 15
    assert [(r.neighborhood, r.incident_count, r.rank) for r in top[:4]] == [
        ("a", 2, 1), ("B", 1, 2), ("DOWNTOWN", 1, 3), ("DOWNTOWN ", 1, 4),
    ]


def test_rolling_average_skips_missing_days(spark):
    daily = spark.createDataFrame(
        [("offense", dt.date(2025, 1, 1), 2), ("offense", dt.date(2025, 1, 2), 4), ("offense", dt.date(2025, 1, 20), 9)],
        "series string, day date, incident_count bigint",
    )
    got = [r.rolling_avg for r in dashboard.rolling_daily_average(daily).orderBy("day").collect()]
    assert got == [2.0, 3.0, 5.0]


def test_delay_histogram_examples(spark):
    base = dt.datetime(2025, 2, 1)
    two = frame(spark, [row(1, base, delay_hours=0), row(2, base, delay_hours=60 * 24)])
    bins = {r.bin: r for r in delays.delay_histogram(two).collect()}
    assert len(bins) == 40 and bins[1].incident_count == 1 and bins[40].incident_count == 1
    assert abs(bins[1].bin_end - bins[1].bin_start - 1.5) < 1e-12
    assert abs(sum(r.density * 1.5 for r in bins.values()) - 1.0) < 1e-9
    same = frame(spark, [row(i, base, delay_hours=5 * 24) for i in range(3)])
    bins = {r.bin: r for r in delays.delay_histogram(same).collect()}
    assert bins[1].bin_start == 4.5 and bins[40].bin_end == 5.5
    assert sum(r.incident_count for r in bins.values()) == 3
    assert delays.delay_histogram(frame(spark, [row(1, base, delay_hours=-30)])).count() == 0


def test_delay_stats_and_frequency(spark):
    base = dt.datetime(2025, 2, 1)
    rows = frame(spark, [row(i, base, delay_hours=24 * d) for i, d in enumerate([0, 1, 4, 9, 61, -1])])
    s = delays.delay_stats(rows).first()
    assert (s.delay_count, s.mean_delay, s.median_delay) == (4, 3.5, 2.5)
    bars = {r.bin_start: r.incident_count for r in delays.delay_frequency(rows, width=5).collect()}
    assert bars == {0: 3, 5: 1}
    empty = delays.delay_stats(frame(spark, [row(1, base, delay_hours=-48)])).first()
    assert (empty.delay_count, empty.mean_delay, empty.median_delay) == (0, None, None)


def test_approximate_quantiles_within_rank_bound(spark):
    base = dt.datetime(2025, 2, 1)
    values = [(i * 7919) % 61 for i in range(3000)]
    rows = frame(spark, [row(i, base, delay_hours=24 * d) for i, d in enumerate(values)])
    n = len(values)
    for r in delays.delay_quantiles_approx(rows).collect():
        assert r.delay_days in values
        at_most = sum(v <= r.delay_days for v in values)
        below = sum(v < r.delay_days for v in values)
        assert at_most >= (r.q - 0.01) * n and below <= (r.q + 0.01) * n


def test_choropleth_classes(spark):
    filled = spark.createDataFrame([(i, f"Z{i}", c) for i, c in enumerate([0, 5, 6, 12, 0])],
                                   "zone_id bigint, zone_name string, incident_count bigint")
    got = {r.zone_id: r["class"] for r in spatial.choropleth_classes(filled).collect()}
    assert got == {0: 1, 1: 3, 2: 4, 3: 6, 4: 1}
    flat = spark.createDataFrame([(0, "Z", 3), (1, "Y", 3)], "zone_id bigint, zone_name string, incident_count bigint")
    assert {r["class"] for r in spatial.choropleth_classes(flat).collect()} == {1}


def test_shares_sum_to_one_and_counts_skip_null_zones(spark):
    day = dt.datetime(2025, 5, 3)
    rows = frame(spark, [row(1, day, zone=1), row(2, day, zone=1, category="ALL OTHER"), row(3, day)])
    shares = dashboard.offense_category_share(rows).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-12
    assert {r.zone_name: r.incident_count for r in dashboard.zone_counts(rows).collect()} == {"Z1": 2}
    markers = dashboard.marker_points(rows).where(F.col("report_number") == "R2").first()
    assert markers.color == "blue"


def test_dashboard_bundle_matches_single_datasets(spark, small_dir):
    from incidentlens.plans import catalog
    from incidentlens.plans.dashboard import dashboard_tables
    from incidentlens.sources.tables import read_zones

    tables = dashboard_tables(catalog.zone_join(spark, small_dir), read_zones(spark, small_dir)).tables
    rows = lambda df: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)
    assert len(tables) == 23
    for name in tables.keys() - {"export"}:
        assert rows(tables[name]) == rows(getattr(catalog, name)(spark, small_dir)), name
