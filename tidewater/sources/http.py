"""Fetching replies from HTTP APIs on executors.

Requests run inside ``mapInPandas`` tasks, so fetch concurrency is the
number of partitions of the request table, which is how rate limits are
respected. Every request, including each retry, becomes one row of the
landed response table
``(request_id, run_id, source, strategy, page_no, attempt, url, status, body, fetched_at)``;
decoding happens later from that table (see :mod:`tidewater.sources.responses`),
so a task rerun by Spark never makes a decoded result depend on a second
round of requests. The access token is removed from every stored URL.

The transport is injected: a picklable factory that returns a function
``get(url) -> (status, body)`` on the executor. Tests pass a fake one; a
deployment passes one built on its HTTP client.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Get = Callable[[str], tuple[int, str | None]]
TransportFactory = Callable[[], Get]

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("strategy", T.StringType(), False),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

_TOKEN = re.compile(r"(/rest/[0-9]+/)[^/?#]*")


def redact(url: str) -> str:
    """The URL with the access token (the segment after ``/rest/<digits>/``) replaced by ``***``."""
    return _TOKEN.sub(r"\1***", url)


@dataclass(frozen=True)
class RetryPolicy:
    """Retries of rate-limited or unavailable replies with jittered exponential back-off.

    Statuses in ``retry_on`` are retried at most ``max_retries`` times; the
    n-th retry waits ``min(cap, base * 2**(n-1))`` seconds plus up to
    ``jitter`` seconds.
    """

    retry_on: tuple[int, ...] = (429, 503)
    max_retries: int = 5
    base: float = 1.0
    cap: float = 30.0
    jitter: float = 1.0

    def delay(self, retry_no: int, rng: random.Random) -> float:
        return min(self.cap, self.base * 2 ** (retry_no - 1)) + rng.random() * self.jitter


def fetch_with_retries(
    url: str,
    get: Get,
    policy: RetryPolicy,
    sleep: Callable[[float], None] = time.sleep,
    rng: random.Random | None = None,
) -> list[tuple[int, int | None, str | None, dt.datetime]]:
    """All attempts of one request as ``(attempt, status, body, fetched_at)``."""
    rng = rng or random.Random()
    attempts = []
    for attempt in range(1, policy.max_retries + 2):
        try:
            status, body = get(url)
        except OSError as exc:
            status, body = None, f"transport error: {exc}"
        attempts.append((attempt, status, body, dt.datetime.now(dt.timezone.utc)))
        if status not in policy.retry_on or attempt > policy.max_retries:
            break
        sleep(policy.delay(attempt, rng))
    return attempts


@dataclass(frozen=True)
class RecordFetch:
    """Per-record requests of one source: ``url_template.format(id=...)`` per id."""

    source: str
    run_id: int
    url_template: str
    transport: TransportFactory
    policy: RetryPolicy = RetryPolicy()
    strategy: str = "detail"
    sleep: Callable[[float], None] = time.sleep

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = self.transport()
        rng = random.Random()
        for batch in batches:
            rows = []
            for record_id in batch["id"].astype(str):
                url = self.url_template.format(id=record_id)
                for attempt, status, body, at in fetch_with_retries(url, get, self.policy, self.sleep, rng):
                    rows.append(
                        (f"{self.run_id}-{self.source}-{record_id}-{attempt}", self.run_id, self.source,
                         self.strategy, None, attempt, redact(url), status, body, at)
                    )
            yield pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())


def fetch_records(ids: DataFrame, fetch: RecordFetch, concurrency: int) -> DataFrame:
    """Fetch every id of ``ids`` (column ``id``) with at most ``concurrency`` parallel tasks."""
    return ids.select("id").repartition(concurrency).mapInPandas(fetch, RESPONSE_SCHEMA)


# Given a page's (status, body) and its number, the URL of the next page or None.
NextPage = Callable[[int | None, str | None, int], str | None]


def next_start(url_of: Callable[[int], str]) -> NextPage:
    """Paging rule of list endpoints: follow ``next`` as ``start``; stop on an empty page."""

    def rule(status, body, page_no):
        if status != 200 or body is None:
            return None
        reply = json.loads(body)
        nxt = reply.get("next")
        result = reply.get("result")
        if nxt is None or (isinstance(result, list) and not result):
            return None
        return url_of(int(nxt))

    return rule


@dataclass(frozen=True)
class PageFetch:
    """Paged requests, one chain per input row: the first URL, then ``next_page``."""

    run_id: int
    strategy: str
    transport: TransportFactory
    next_page: Callable[[str], NextPage]
    policy: RetryPolicy = RetryPolicy()
    sleep: Callable[[float], None] = time.sleep

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = self.transport()
        rng = random.Random()
        for batch in batches:
            for source, first_url in zip(batch["source"], batch["url"]):
                rule = self.next_page(source)
                url, page_no, asked = first_url, 0, set()
                while url is not None:
                    if url in asked:
                        raise RuntimeError(f"the pages of {source} lead back to {redact(url)}")
                    asked.add(url)
                    tries = fetch_with_retries(url, get, self.policy, self.sleep, rng)
                    rows = [
                        (f"{self.run_id}-{source}-p{page_no}-{attempt}", self.run_id, source, self.strategy,
                         page_no, attempt, redact(url), status, body, at)
                        for attempt, status, body, at in tries
                    ]
                    yield pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())
                    _, status, body, _ = tries[-1]
                    url = rule(status, body, page_no)
                    page_no += 1


def fetch_pages(starts: DataFrame, fetch: PageFetch, concurrency: int) -> DataFrame:
    """Follow the page chain of every ``(source, url)`` row, ``concurrency`` chains at a time.

    Pages of one chain are fetched in order by one task, since each page
    names the next; different chains run in parallel.
    """
    return starts.select("source", "url").repartition(concurrency).mapInPandas(fetch, RESPONSE_SCHEMA)


def _csv_rows(body: str) -> int:
    """Data rows of a CSV reply (header excluded), honouring quoted line breaks."""
    return max(0, sum(1 for _ in csv.reader(io.StringIO(body), delimiter=";")) - 1)


def next_offset(url_of: Callable[[int], str], page_size: int) -> NextPage:
    """Paging rule of offset queries: ask for the next ``page_size`` rows until a short page.

    A reply other than 200 stops the chain (and is landed for audit).
    """

    def rule(status, body, page_no):
        if status != 200 or body is None or _csv_rows(body) < page_size:
            return None
        return url_of((page_no + 1) * page_size)

    return rule


def next_cursor(url_of: Callable[[str], str]) -> NextPage:
    """Paging rule of cursor queries: follow ``next_cursor`` while ``has_more``."""

    def rule(status, body, page_no):
        if status != 200 or body is None:
            return None
        reply = json.loads(body)
        if not reply.get("has_more") or not reply.get("next_cursor"):
            return None
        return url_of(reply["next_cursor"])

    return rule


@dataclass(frozen=True)
class StridedOffsetFetch:
    """Offset pages of one query fetched by ``lanes`` tasks at once.

    Lane ``i`` asks for pages ``i, i + lanes, i + 2 * lanes, ...`` and stops
    after its first short or failed page, so a large table is paged in
    parallel although no row count is known up front. Pages past the first
    short page are landed too and dropped when decoding (see
    :func:`tidewater.sources.csv_pages.pages_until_short`).
    """

    run_id: int
    source: str
    url_of: Callable[[int], str]
    page_size: int
    lanes: int
    transport: TransportFactory
    policy: RetryPolicy = RetryPolicy()
    sleep: Callable[[float], None] = time.sleep

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = self.transport()
        rng = random.Random()
        for batch in batches:
            for lane in batch["lane"]:
                page_no = int(lane)
                while True:
                    url = self.url_of(page_no * self.page_size)
                    tries = fetch_with_retries(url, get, self.policy, self.sleep, rng)
                    rows = [
                        (f"{self.run_id}-{self.source}-p{page_no}-{attempt}", self.run_id, self.source, "table",
                         page_no, attempt, redact(url), status, body, at)
                        for attempt, status, body, at in tries
                    ]
                    yield pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())
                    _, status, body, _ = tries[-1]
                    if status != 200 or body is None or _csv_rows(body) < self.page_size:
                        break
                    page_no += self.lanes


def fetch_offset_pages(spark: SparkSession, fetch: StridedOffsetFetch) -> DataFrame:
    """Land every page of one offset-paged query, ``fetch.lanes`` requests at a time."""
    lanes = spark.range(fetch.lanes).select(F.col("id").cast("int").alias("lane"))
    return lanes.repartition(fetch.lanes).mapInPandas(fetch, RESPONSE_SCHEMA)
