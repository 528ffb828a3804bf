"""Wall-clock timestamps carry no zone: results must not depend on the session time zone."""

from __future__ import annotations

from incidentlens.plans import catalog

ZONE_SENSITIVE = ["recent_incidents", "daily_counts", "hourly_subcategory_counts", "report_delay_days",
                  "missed_late_records", "ingest_cursor", "late_arrival_profile"]


def _rows(spark, folder, name):
    return sorted(map(tuple, getattr(catalog, name)(spark, folder).collect()), key=repr)


def _without_instant(rows):
    """Drops fetched_at, an instant that is shown in the session zone."""
    return [r[:3] + r[4:] for r in rows]


def test_results_ignore_the_session_time_zone(spark, tiny_dir):
    before = {name: _rows(spark, tiny_dir, name) for name in ZONE_SENSITIVE}
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = {name: _rows(spark, tiny_dir, name) for name in ZONE_SENSITIVE}
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    for name in ZONE_SENSITIVE:
        if name == "missed_late_records":
            assert _without_instant(after[name]) == _without_instant(before[name]), name
        else:
            assert after[name] == before[name], name
