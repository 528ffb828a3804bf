"""The paged feed reader, replaying saved pages from a folder (no network)."""

from __future__ import annotations

import datetime as dt
import json
from incidentlens.sources.feed_reader import read_feed_days

STORE_SCHEMA = "report_number string, seq bigint, record map<string,string>"


def save_pages(root, day, records, page_size):
    folder = root / day
    folder.mkdir(parents=True)
    for offset in range(0, len(records), page_size):
        (folder / f"{offset}.json").write_text(json.dumps(records[offset:offset + page_size]), encoding="utf-8")


def _records(day, n, prefix):
    # Invented feed records for the test.
    return [{"report_number": f"{prefix}-{i % 3}", "offense_date": f"{day}T0{i % 10}:00:00.000",
             "offense_id": f"{prefix}{i}", "latitude": None if i == 1 else "40.1"} for i in range(n)]


def test_days_are_read_page_by_page(spark, tmp_path):
    first = _records("2025-06-01", 5, "A")
    third = _records("2025-06-03", 2, "C")
    save_pages(tmp_path, "2025-06-01", first, 2)
    save_pages(tmp_path, "2025-06-03", third, 2)
    df = read_feed_days(spark, f"file://{tmp_path}", dt.date(2025, 6, 1), dt.date(2025, 6, 3),
                        run_id=7, page_size=2)
    rows = sorted(df.collect(), key=lambda r: r.seq)
    assert [json.loads(r.body) for r in rows] == first + third
    assert [r.page_offset for r in rows if r.page_day == dt.date(2025, 6, 1)] == [0, 0, 2, 2, 4]
    assert len({r.seq for r in rows}) == len(rows)
    assert all(r.seq // 10**9 == 7 for r in rows)
    empty = read_feed_days(spark, f"file://{tmp_path}", dt.date(2025, 6, 3), dt.date(2025, 6, 1), run_id=7)
    assert empty.count() == 0
