"""Each dataset with a DuckDB statement is compared with it over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from incidentlens.plans import catalog
from incidentlens.plans.oracles import oracle_queries

STATEMENTS = oracle_queries()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b):
    """Equal, but for the last of the nine digits: values halfway between two may be rounded either way."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    return a == b or isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.5e-9


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for table in ("feed_records", "incident_store", "zones"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(small_dir, table)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_dataset_matches_its_statement(spark, duck, small_dir, name):
    spark_df = getattr(catalog, name)(spark, small_dir)
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=repr)
    rel = duck.sql(STATEMENTS[name])
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert list(spark_df.columns) == list(rel.columns)
    assert got == want or _same(tuple(got), tuple(want))


# Datasets most exposed to nulls, repeated rows and repeated keys.
ODD_SENSITIVE = [
    "typed_incidents", "clean_incidents", "zone_join", "feed_scan", "skipped_feed_records", "keyed_upsert",
    "duplicate_report", "category_audit", "facet_options", "top_neighborhoods", "missed_late_records",
    "collapsed_offenses", "datetime_repair", "normalize_column_names",
]


@pytest.fixture(scope="module")
def odd_dir(tables_root):
    folder = os.path.join(tables_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd table set beside the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for table in ("feed_records", "incident_store", "zones"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, table)}.parquet')")
    return con
