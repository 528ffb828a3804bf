"""The wide table's columns come from the records themselves."""

from __future__ import annotations

from incidentlens.operators.wide import fill_report, wide_store
from incidentlens.plans import catalog
from incidentlens.session import stored

SCHEMA = "report_number string, record map<string,string>"


def test_columns_and_values_follow_the_records(spark):
    # Made-up records, with field names that differ in case, hold odd characters or never have a value.
    store = spark.createDataFrame([
        ("a", {"beat": "K1", "Beat": "K2", "no value": None}), ("b", {"Beat": None, "beat": "k1", ":@zone.`x`": ""}), ("c", {}), ("d", None),
        ("e", {"BEAT": "K1", "beat": "other", "é ,;{}()=": "1"}),
    ], SCHEMA)
    table = stored(wide_store(store), "wide")
    assert table.count() == 5
    assert sorted(r["beat"] for r in table.where("beat is not null").collect()) == ["K1", "K2", "k1"]
    assert {tuple(r) for r in fill_report(table).collect()} == {("beat", 3, 3), ("no value", 0, 0), (":@zone.`x`", 1, 1), ("é ,;{}()=", 1, 1)}
    assert fill_report(wide_store(store.where("report_number = 'c'"))).count() == 0


def test_every_stored_field_is_a_column(spark, small_dir):
    report = {r.column_name: r.value_count for r in catalog.full_store_table(spark, small_dir).collect()}
    assert len(report) == 18 and report["report_number"] == 4500
