"""Positions numbered by all tasks together."""

from __future__ import annotations

from pyspark.sql import functions as F

from incidentlens.operators.ranking import ranked


def test_positions_within_groups(spark):
    rows = [(n * 7919 % 1000, None if n % 3 == 0 else "ab"[n % 2]) for n in range(1000)]
    df = spark.createDataFrame(rows, "value int, name string").repartition(5)
    found = {(r["name"], r["value"]): r["rank"] for r in ranked(df, [F.col("value")], "name").collect()}
    for name in (None, "a", "b"):
        values = sorted(v for v, n in rows if n == name)
        assert [found[name, v] for v in values] == list(range(1, len(values) + 1))
    assert sorted(r["rank"] for r in ranked(df, [F.desc("value")]).collect()) == list(range(1, 1001))
