"""The event feed as a Spark data source, read window by window.

::

    spark.dataSource.register(FeedSource)
    replies = (spark.read.format("event_feed")
               .option("starttime", "2024-01-01").option("endtime", "2024-03-01").option("days", 7).load())

Each window is a partition of its own: a lost task asks again for its own window only, and the cores of
the cluster bound how many requests run at once.  A window that the feed does not answer is asked again
after growing pauses; its last reply tells what went wrong.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tremor.functions.columns import COUNT_PATH, FEED_BASE_URL, QUERY_PATH
from tremor.session import ship_by_value
from tremor.sources import feed

ship_by_value(__name__)


@dataclass
class FeedWindow(InputPartition):
    """Days from ``start`` up to, but not including, ``end``."""

    start: str
    end: str


def answered(kind: str, status: int | None, body: str | None) -> bool:
    """Whether a reply holds a whole number for a count, or an object with a features array for a query."""
    if status != 200:
        return False
    try:
        found = json.loads(body or "")
    except ValueError:
        return False
    if kind == "count":
        return type(found) is int
    return isinstance(found, dict) and isinstance(found.get("features"), list)


class FeedReader(DataSourceReader):
    def __init__(self, options) -> None:
        given = lambda name, default: options.get(name, default)
        self.start, self.end = (dt.date.fromisoformat(options[name]) for name in ("starttime", "endtime"))
        self.days, self.attempts = int(given("days", 1)), int(given("attempts", 5))
        self.pause, self.timeout = float(given("pause", 1.0)), float(given("timeout", 60.0))
        self.kind, self.base = given("kind", "query"), given("base", FEED_BASE_URL)
        if self.days < 1 or self.attempts < 1 or self.kind not in ("query", "count"):
            raise ValueError("days and attempts must be at least 1, and kind 'query' or 'count'")

    def partitions(self) -> list[FeedWindow]:
        starts = range(0, (self.end - self.start).days, self.days)
        day = lambda n: min(self.end, self.start + dt.timedelta(days=n)).isoformat()
        return [FeedWindow(day(n), day(n + self.days)) for n in starts]

    def read(self, window: FeedWindow):
        if window is None:  # no window at all: the last day is not after the first
            return
        url = f"{self.base}{QUERY_PATH if self.kind == 'query' else COUNT_PATH}{window.start}&endtime={window.end}"
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.pause * 2 ** (attempt - 2))
            status, body = feed._http_get(url, self.timeout)
            ok = answered(self.kind, status, body)
            if ok:
                break
        yield self.kind, window.start, window.end, url, status, body, attempt, ok


class FeedSource(DataSource):
    """Replies of the feed, one row per window.

    Options: ``starttime`` and ``endtime`` (days, the last not included), ``days`` of a window (1),
    ``kind`` (``query`` or ``count``), ``attempts`` (5), ``pause`` before the second attempt (1 second,
    doubled each time), ``timeout`` (60 seconds) and ``base``, the address of the feed.
    """

    @classmethod
    def name(cls) -> str:
        return "event_feed"

    def schema(self) -> str:
        return f"{feed.REPLY_DDL}, attempts int, ok boolean"

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options)
