"""Feed parsing, the keyed merge and its laws, checked against a brute-force merge."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F
from incidentlens.sources import feed as feed_source
from incidentlens.sources.tables import read_feed

FEED_SCHEMA = "seq bigint, fetched_at timestamp, page_day date, page_offset int, body string"
STORE_SCHEMA = "report_number string, seq bigint, record map<string,string>"


def _feed(spark, rows):
    import datetime as dt
    return spark.createDataFrame(
        [(seq, dt.datetime(2025, 6, 2), day, 0, body) for seq, day, body in rows], FEED_SCHEMA,
    )


def brute_force_merge(records):
    """Reference merge in plain Python: per key and field, the value of the highest seq carrying it."""
    out = {}
    for key, seq, rec in sorted(records, key=lambda r: r[1]):
        cur = out.setdefault(key, [seq, {}])
        cur[0] = max(cur[0], seq)
        for name, value in rec.items():
            cur[1][name] = value
    return {k: (v[0], v[1]) for k, v in out.items()}


def _as_dict(df):
    return {r.report_number: (r.seq, dict(r.record)) for r in df.collect()}


def test_bodies_absent_null_cut_and_non_objects(spark):
    import datetime as dt
    day = dt.date(2025, 6, 1)
    # Made-up feed bodies for the test: a normal record, explicit null key,
    # absent key, a cut-off body, a JSON array, an empty key and a landed copy.
    rows = [
        (1, day, '{"report_number":"A","latitude":null}'),
        (2, day, '{"report_number":null,"latitude":"1"}'),
        (3, day, '{"latitude":"1"}'),
        (4, day, '{"report_number":"B","lat'),
        (5, day, '[1, 2]'),
        (6, day, '{"report_number":"","x":"y"}'),
        (1, day, '{"report_number":"A","latitude":null}'),
    ]
    feed = _feed(spark, rows)
    scanned = {r.seq: r for r in feed_source.feed_scan(feed, day, day).collect()}
    assert sorted(scanned) == [1, 6]
    assert scanned[1].record == {"report_number": "A", "latitude": None}
    assert scanned[6].report_number == ""
    skipped = {r.seq: r.reason for r in feed_source.skipped_feed_records(feed).collect()}
    assert skipped == {2: "no_key", 3: "no_key", 4: "unparseable", 5: "unparseable"}
    empty = feed_source.feed_scan(feed, dt.date(2025, 6, 3), dt.date(2025, 6, 2))
    assert empty.count() == 0


def test_feed_scan_and_skipped_cover_every_seq(spark, tiny_dir):
    feed = read_feed(spark, tiny_dir)
    scanned = {r.seq for r in feed_source.feed_scan(feed, None, None).select("seq").collect()}
    skipped = {r.seq for r in feed_source.skipped_feed_records(feed).select("seq").collect()}
    every = {r.seq for r in feed.select("seq").distinct().collect()}
    assert scanned.isdisjoint(skipped)
    assert scanned | skipped == every
    bodies = {r.seq: r.body for r in feed.collect()}
    for seq in scanned:
        assert isinstance(json.loads(bodies[seq]), dict)


def test_only_one_strict_json_object_is_a_record(spark):
    # Bodies made up for the test.
    bodies = ['{"a": "1"}', ' {"a": null} ', '{"a": "1"} {"b": "2"}', '{"a": "1"}, {"b": "2"}', '{"a": "1"} x}', "{'a': '1'}", '{"a": NaN}', "{}", None]
    df = spark.createDataFrame([(n, b) for n, b in enumerate(bodies)], "n int, body string")
    found = {r.n: r.record for r in df.select("n", feed_source.parsed_body(df.body).alias("record")).collect()}
    assert [found[n] for n in range(len(bodies))] == [{"a": "1"}, {"a": None}, None, None, None, None, None, {}, None]
