"""Reading the paged JSON feed itself, as a Spark data source.

The feed answers GET requests with a JSON array of records, filtered, ordered
and paged by query parameters: ``$where`` (an offense-date range), ``$order``,
``$limit`` and ``$offset``. The data source makes one input partition per
offense day, so days are fetched in parallel by executors, each day page by
page until a page comes back empty. Each day is a half-open window
``[day 00:00, next day 00:00)`` and pages are ordered by offense date with the
report number as a tie-breaker, so offset paging neither skips nor repeats
records within a run.

Rows have the landed-feed layout (``seq``, ``fetched_at``, ``page_day``,
``page_offset``, ``body``). ``seq`` is made from the run, the day and the
record's place in that day, so later runs land higher values and a retried
task reproduces the same values. A run has 10**9 values, which its days share
equally:

    seq = run_id * 10**9 + day_index * (10**9 // days) + position_in_day

A day with more records than its share stops the run with an error; fetch
fewer days at once then.

A ``file:`` URL reads saved pages instead of making requests: the page at
``offset`` of ``day`` is the JSON array in ``<folder>/<day>/<offset>.json``,
and a missing file is an empty page. Every worker must reach the folder; a
missing folder is an error. This replays a saved fetch without the
network.

Parallel days multiply the request rate against the feed; ``max_parallel_days``
caps how many days are fetched at once and ``pause_seconds`` spaces the
requests of each day.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_SOURCE_NAME = "incident_feed"
LANDED_SCHEMA = "seq bigint, fetched_at timestamp, page_day date, page_offset int, body string"

# Defaults of the feed's paging: records per page, request timeout (seconds)
# and pause after each non-empty page (seconds).
PAGE_SIZE = 1000
REQUEST_TIMEOUT = 30
PAGE_PAUSE = 1.0

RECORDS_PER_RUN = 10**9


class DayPartition(InputPartition):
    def __init__(self, day: str, first: int, most: int):
        self.day = day
        self.first = first
        self.most = most


def _days(start: str, end: str) -> list[str]:
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def _fetch_http(url: str, params: dict, timeout: float) -> list:
    query = urllib.parse.urlencode(params)
    with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as response:
        return json.loads(response.read().decode("utf-8"))


def _fetch_saved(url: str, day: str, offset: int) -> list:
    folder = urllib.parse.urlparse(url).path
    if not os.path.isdir(folder):
        raise FileNotFoundError(f"no folder of saved pages at {folder}")
    path = os.path.join(folder, day, f"{offset}.json")
    if not os.path.exists(path):
        return []
    with open(path, encoding="utf-8") as fh:
        return json.load(fh)


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.start = options["start"]
        self.end = options["end"]
        self.page_size = int(options.get("page_size", PAGE_SIZE))
        self.timeout = float(options.get("timeout", REQUEST_TIMEOUT))
        self.pause = float(options.get("pause_seconds", PAGE_PAUSE))
        self.date_field = options.get("date_field", "offense_date")
        self.key_field = options.get("key_field", "report_number")
        self.run_id = int(options["run_id"])

    def partitions(self):
        days = _days(self.start, self.end) if self.start <= self.end else []
        share = RECORDS_PER_RUN // max(1, len(days))
        return [DayPartition(day, self.run_id * RECORDS_PER_RUN + i * share, share) for i, day in enumerate(days)]

    def _page(self, day: str, offset: int) -> list:
        if self.url.startswith("file:"):
            return _fetch_saved(self.url, day, offset)
        next_day = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
        params = {
            "$where": f"{self.date_field} >= '{day}T00:00:00' AND {self.date_field} < '{next_day}T00:00:00'",
            "$order": f"{self.date_field} ASC, {self.key_field} ASC",
            "$limit": self.page_size,
            "$offset": offset,
        }
        return _fetch_http(self.url, params, self.timeout)

    def read(self, partition: DayPartition | None):
        if partition is None:
            # An empty day range: Spark still runs one task without a partition.
            return
        day = dt.date.fromisoformat(partition.day)
        offset = 0
        while True:
            page = self._page(partition.day, offset)
            if not page:
                return
            fetched = dt.datetime.now(dt.timezone.utc)
            for i, record in enumerate(page):
                position = offset + i
                if position >= partition.most:
                    raise ValueError(f"day {partition.day} has more than {partition.most} records; fetch fewer days at once")
                yield (partition.first + position, fetched, day, offset, json.dumps(record, ensure_ascii=False))
            offset += self.page_size
            if self.pause > 0 and not self.url.startswith("file:"):
                time.sleep(self.pause)


class FeedDataSource(DataSource):
    """``spark.read.format("incident_feed")`` with options url, start, end and run_id."""

    @classmethod
    def name(cls) -> str:
        return FEED_SOURCE_NAME

    def schema(self) -> str:
        return LANDED_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)


def read_feed_days(spark: SparkSession, url: str, start: dt.date, end: dt.date, run_id: int | None = None,
                   page_size: int = PAGE_SIZE, pause_seconds: float = PAGE_PAUSE,
                   max_parallel_days: int = 4) -> DataFrame:
    """The records the feed returns for each offense day from ``start`` to ``end``, both included.

    Nothing is fetched until an action runs; land the result (``land_feed``)
    before using it twice. ``max_parallel_days`` caps the concurrent days.
    """
    spark.dataSource.register(FeedDataSource)
    run = run_id if run_id is not None else int(time.time())
    fetched = (
        spark.read.format(FEED_SOURCE_NAME)
        .option("url", url)
        .option("start", start.isoformat())
        .option("end", end.isoformat())
        .option("run_id", str(run))
        .option("page_size", str(page_size))
        .option("pause_seconds", str(pause_seconds))
        .load()
    )
    return fetched.coalesce(max_parallel_days) if max_parallel_days > 0 else fetched


def land_feed(fetched: DataFrame, path: str) -> DataFrame:
    """Writes fetched pages once as Parquet and returns the landed copy, so no action fetches twice."""
    fetched.write.parquet(path)
    return fetched.sparkSession.read.parquet(path)
