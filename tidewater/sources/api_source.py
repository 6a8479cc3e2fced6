"""The business APIs as a Spark data source: ``spark.read.format("api_records")``.

Each row is a record as a raw envelope with the time of its last change::

    register(spark)
    orders = (
        spark.read.format("api_records")
        .options(strategy="offset", url="https://sales.example.com/query", table="invoice", changed_key="time_modification")
        .option("transport", "company.http:session")
        .load()
        .where("changed_at >= '2025-06-21'")
    )

A filter on ``changed_at`` becomes part of the requests, so records that didn't change
since that day are never sent. Spark still applies the filter itself, since the APIs compare whole days.

An extract is read by several tasks at once:

* ``offset`` (sales database): one task per range of ``range_rows`` rows, as far as ``expected_rows``
  reaches; the last range has no end. Without ``expected_rows``, one task reads everything.
* ``list`` (CRM): the first reply tells the number of records, which is divided in the same way.
* ``cursor`` (workspace): a chain of cursors can only be read in order, so the range of edit
  times is halved until each slice fits one page or ``slices`` slices are reached.

A page that ends in another status than 200, or holds no records, fails the read.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from importlib import import_module

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, InputPartition

from tidewater.sources.http import RetryPolicy, fetch_with_retries, redact

SCHEMA = "id string, success boolean, content string, changed_at timestamp"
UTC = dt.timezone.utc

# Sends a request (a URL and, for a POST, its JSON body) and returns status and reply text.
Send = Callable[[str, str | None], tuple[int, str | None]]


class PageFailed(RuntimeError):
    """A page of an extract did not end in a successful reply with records."""


def transport(options: dict) -> Send:
    """The function that sends requests: ``transport`` names its factory as ``module:function``."""
    module, function = options["transport"].split(":")
    return getattr(import_module(module), function)(options)


def recording(options: dict) -> Send:
    """A transport that answers from recorded replies, for trying a job out without the API.

    ``recording`` names a Parquet table with ``source, url, request_body, attempt, status, reply_body``
    that every task can open; a task holds the replies of one ``source``.
    """
    import pyarrow.parquet as pq

    def key(url: str, body: str | None) -> tuple:
        return url, json.dumps(json.loads(body), sort_keys=True) if body else None

    columns = ["url", "request_body", "attempt", "status", "reply_body"]
    found = pq.read_table(options["recording"], columns=columns, filters=[("source", "=", options["source"])]).to_pylist()
    replies = {(key(r["url"], r["request_body"]), r["attempt"]): (r["status"], r["reply_body"]) for r in found}
    sent: Counter = Counter()

    def send(url: str, body: str | None) -> tuple[int, str | None]:
        request = key(url, body)
        sent[request] += 1
        return replies.get((request, sent[request]), (404, None))

    return send


def instant(text: str | None) -> dt.datetime | None:
    """A change time as sent by the APIs; without an offset it is taken as UTC."""
    if not text:
        return None
    at = dt.datetime.fromisoformat(text)
    return at if at.tzinfo else at.replace(tzinfo=UTC)


class ApiReader(DataSourceReader):
    """What the strategies share: the pushed cutoff, sending a request and making rows."""

    id_key = "id"

    def __init__(self, options: dict):
        self.options = options
        self.since: dt.datetime | None = None  # earliest change time that a filter lets through
        self.after = False  # whether that time itself is left out

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (GreaterThan, GreaterThanOrEqual, EqualTo)) and f.attribute == ("changed_at",) and "changed_key" in self.options:
                value = f.value if f.value.tzinfo else f.value.replace(tzinfo=UTC)
                if self.since is None or value > self.since:
                    self.since, self.after = value.astimezone(UTC), isinstance(f, GreaterThan)
            yield f

    def size(self, name: str, default: int) -> int:
        return int(self.options.get(name, default))

    def ask(self, send: Send, url: str, body: str | None = None) -> str:
        *_, (_, status, text, _) = fetch_with_retries(url, lambda u: send(u, body), RetryPolicy())
        if status != 200 or text is None:
            raise PageFailed(f"{redact(url)} ended in status {status}")
        return text

    def rows(self, records: Sequence[dict]) -> Iterator[tuple]:
        changed_key = self.options.get("changed_key")
        for record in records:
            key = record.get(self.id_key)
            changed = instant(record.get(changed_key)) if changed_key else None
            yield None if key is None else str(key), True, json.dumps(record, ensure_ascii=False), changed


def ranges(total: int, step: int, width: int) -> list[tuple[int, int | None]]:
    """Ranges of about ``width`` rows, in whole pages of ``step``, that cover ``total`` rows; the last has no end."""
    width = max(1, width // step) * step
    starts = list(range(0, max(total, 1), width))
    return list(zip(starts, [*starts[1:], None], strict=True))


class OffsetReader(ApiReader):
    """``LIMIT n OFFSET k`` pages of one table of the sales database, as CSV."""

    def partitions(self) -> list[InputPartition]:
        found = ranges(self.size("expected_rows", 0), self.size("page_size", 1000), self.size("range_rows", 50_000))
        return [InputPartition(r) for r in found]

    def query(self) -> str:
        changed = f" and {self.options['changed_key']} >= date '{self.since:%Y-%m-%d}'" if self.since else ""
        return f'select * from public."{self.options["table"]}" where true{changed} order by 1 asc'

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        send, size = transport(self.options), self.size("page_size", 1000)
        offset, end = partition.value
        while end is None or offset < end:
            body = json.dumps({"query": f"{self.query()} LIMIT {size} OFFSET {offset}", "separator": ";"})
            text = self.ask(send, self.options["url"], body).replace("\r", "").encode("latin-1").decode("utf-8")
            names, *lines = [line for line in csv.reader(io.StringIO(text), delimiter=";") if line]
            yield from self.rows([dict(zip(names, [v or None for v in line], strict=True)) for line in lines])
            if len(lines) < size:
                return
            offset += size


class ListReader(ApiReader):
    """List pages of one CRM source; ``url`` is that of the list method, without parameters."""

    id_key = "ID"

    def page(self, send: Send, start: int) -> dict:
        changed = ""
        if self.since:
            # The API leaves out the day's first instant, which a filter with >= at that instant lets through.
            day = self.since if self.after else self.since - dt.timedelta(microseconds=1)
            changed = f"FILTER[>{self.options['changed_key']}]={day:%Y-%m-%d}&"
        reply = json.loads(self.ask(send, f"{self.options['url']}?{changed}start={start}"))
        if not isinstance(reply.get("result"), list):
            raise PageFailed(f"{redact(self.options['url'])} sent no list of records")
        return reply

    def partitions(self) -> list[InputPartition]:
        first = self.page(transport(self.options), 0)
        found = ranges(int(first.get("total", 0)), int(first.get("next") or 1), self.size("range_rows", 5_000))
        return [InputPartition(r) for r in (found if first.get("next") else [(0, None)])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        send = transport(self.options)
        start, end = partition.value
        while start is not None and (end is None or start < end):
            reply = self.page(send, start)
            yield from self.rows(reply["result"])
            start = int(reply["next"]) if reply.get("next") else None


class CursorReader(ApiReader):
    """Pages of one workspace database; ``url`` is that of its query method."""

    def page(self, send: Send, span: tuple, cursor: str | None = None) -> dict:
        """A page of the records edited within ``span``: from its start on, before its end."""
        bounds = [
            {"timestamp": "last_edited_time", "last_edited_time": {name: at}}
            for name, at in zip(("on_or_after", "before"), span, strict=True)
            if at
        ]
        body = {"filter": bounds[0] if len(bounds) == 1 else {"and": bounds}} if bounds else {}
        if cursor:
            body["start_cursor"] = cursor
        reply = json.loads(self.ask(send, self.options["url"], json.dumps(body)))
        if not isinstance(reply.get("results"), list):
            raise PageFailed(f"{self.options['url']} sent no list of records")
        return reply

    def partitions(self) -> list[InputPartition]:
        since = f"{self.since:%Y-%m-%d}" if self.since else None
        most = self.size("slices", 1)
        if most == 1:
            return [InputPartition((since, None))]
        # The longest slice is halved first. Records can be edited after this moment, so the last slice has no end.
        send, done = transport(self.options), []
        start = instant(since or self.options.get("earliest", "2000-01-01"))
        waiting = [(start, dt.datetime.now(UTC).replace(microsecond=0))]
        while waiting and len(waiting) + len(done) < most:
            waiting.sort(key=lambda s: s[1] - s[0])
            begin, end = waiting.pop()
            middle = begin + (end - begin) / 2
            middle = middle.replace(second=0, microsecond=0)  # edit times are whole minutes
            if middle <= begin or not self.page(send, (begin.isoformat(), end.isoformat())).get("has_more"):
                done.append((begin, end))
            else:
                waiting += [(begin, middle), (middle, end)]
        inner = sorted(begin for begin, _ in done + waiting)[1:]
        borders = [since, *[b.isoformat() for b in inner], None]
        return [InputPartition(span) for span in zip(borders, borders[1:])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        send, cursor, more = transport(self.options), None, True
        while more:
            reply = self.page(send, partition.value, cursor)
            yield from self.rows(reply["results"])
            cursor = reply.get("next_cursor")
            more = bool(reply.get("has_more") and cursor)


class ApiRecords(DataSource):
    """Records of one source of a business API (see the module text for its options)."""

    readers = {"offset": OffsetReader, "list": ListReader, "cursor": CursorReader}

    @classmethod
    def name(cls) -> str:
        return "api_records"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ApiReader:
        return self.readers[self.options["strategy"]](dict(self.options))


def register(spark: SparkSession) -> None:
    """Make ``api_records`` known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ApiRecords)
