"""Paged sources and the executor-side fetcher, with an injected fake transport.

Hosts, tokens and replies below are made up for the tests; no network is used.
"""

from __future__ import annotations

import json
import os
import sys

from pyspark import cloudpickle

import pytest

from tidewater.sources.csv_pages import decode_csv_pages
from tidewater.sources.cursor_pages import decode_cursor_replies
from tidewater.sources.http import PageFetch, RecordFetch, RetryPolicy, fetch_pages, fetch_records, next_start
from tidewater.sources.responses import decode_detail

URL = "https://crm.example.net/rest/9/tok-made-up"

# The fake transports below run in Python workers, which cannot import this
# test module by name; ship its code with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_page(folder, page_no, text):
    path = os.path.join(folder, f"page_no={page_no}")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "reply.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_pages_keep_quoted_separators_and_line_breaks(spark, scratch):
    folder = scratch.replace("file:", "")
    write_page(folder, 0, 'id;name;tags\r\n1;"a;b";{x}\r\n2;"line\r\nbreak";\r\n')
    write_page(folder, 1, 'id;name;tags\r\n3;"say ""hi""";{}\r\n4;plain;\r\n')
    write_page(folder, 2, "id;name;tags\r\n5;short;\r\n")
    write_page(folder, 3, "id;name;tags\r\n6;after the short page;\r\n")
    got = {r["id"]: json.loads(r["content"]) for r in decode_csv_pages(spark, folder, 2).collect()}
    assert sorted(got) == ["1", "2", "3", "4", "5"]
    assert got["1"] == {"id": "1", "name": "a;b", "tags": "{x}"}
    assert got["2"] == {"id": "2", "name": "line\nbreak", "tags": None}
    assert got["3"]["name"] == 'say "hi"'


def test_cursor_chain_stops_at_has_more_false(spark):
    def body(ids, more, cursor):
        return json.dumps({"results": [{"id": i} for i in ids], "has_more": more, "next_cursor": cursor})

    replies = spark.createDataFrame(
        [
            ("q", "a", None, body([1, 2], True, "c2")),
            ("q", "b", "c2", body([3, 4], False, "stale")),
            ("q", "c", "stale", body([99], False, None)),
            ("q", "d", "orphan", body([98], False, None)),
        ],
        "query_id string, request_id string, start_cursor string, body string",
    )
    got = sorted(r["id"] for r in decode_cursor_replies(replies).collect())
    assert got == ["1", "2", "3", "4"]


def test_cursor_first_reply_without_results(spark):
    replies = spark.createDataFrame(
        [("q", "a", None, json.dumps({"results": [], "has_more": False, "next_cursor": None}))],
        "query_id string, request_id string, start_cursor string, body string",
    )
    assert decode_cursor_replies(replies).count() == 0


class FakeApi:
    """Replies of a made-up CRM: record 1 is rate limited twice, record 2 always."""

    def __call__(self):
        calls = {}

        def get(url):
            calls[url] = calls.get(url, 0) + 1
            if url.endswith("id=1"):
                return (429, None) if calls[url] <= 2 else (200, json.dumps({"result": {"ID": "1"}}))
            if url.endswith("id=2"):
                return 429, '{"error":"QUERY_LIMIT_EXCEEDED"}'
            return 200, json.dumps({"result": {"ID": url.rsplit("=", 1)[1]}})

        return get


def no_sleep(_seconds):
    return None


def test_record_fetch_retries_and_lands_every_attempt(spark):
    ids = spark.createDataFrame([("1",), ("2",), ("3",)], "id string")
    fetch = RecordFetch("crm.contact", 7, URL + "/crm.contact.get.json?id={id}", FakeApi(), RetryPolicy(), sleep=no_sleep)
    landed = fetch_records(ids, fetch, concurrency=2)
    attempts = {r["url"].rsplit("=", 1)[1]: r["n"] for r in landed.groupBy("url").count().withColumnRenamed("count", "n").collect()}
    assert attempts == {"1": 3, "2": 6, "3": 1}
    assert all("tok-made-up" not in r["url"] for r in landed.collect())


def test_landed_replies_decode(spark):
    listing = spark.createDataFrame([("crm.contact", URL + "/crm.contact.list.json?start=0")], "source string, url string")

    class Listing:
        def __call__(self):
            records = FakeApi()()

            def get(url):
                if "list" in url:
                    return 200, json.dumps({"result": [{"ID": "1"}, {"ID": "2"}], "total": 2})
                return records(url)
            return get

    pages = fetch_pages(
        listing,
        PageFetch(7, "detail", Listing(), lambda source: next_start(lambda n: f"{URL}/crm.contact.list.json?start={n}"), sleep=no_sleep),
        concurrency=1,
    )
    ids = spark.createDataFrame([("1",), ("2",)], "id string")
    records = fetch_records(ids, RecordFetch("crm.contact", 7, URL + "/crm.contact.get.json?id={id}", Listing(), sleep=no_sleep), 2)
    decoded = {r["id"]: r for r in decode_detail(pages.unionByName(records)).collect()}
    assert decoded["1"]["success"] is True and decoded["1"]["attempts"] == 3
    assert decoded["2"]["success"] is False and decoded["2"]["attempts"] == 6


def test_retry_delays_grow_and_are_capped():
    import random

    policy = RetryPolicy()
    rng = random.Random(0)
    delays = [policy.delay(n, rng) for n in range(1, 7)]
    assert all(a < b + 1 for a, b in zip(delays, delays[1:]))
    assert max(delays) <= policy.cap + policy.jitter


def test_offset_paging_lands_and_decodes(spark, scratch):
    from tidewater.sources.csv_pages import land_csv_replies
    from tidewater.sources.http import next_offset

    # A made-up sales database of five rows served in pages of two.
    table = [("1", "a;b"), ("2", "x"), ("3", 'q"uote'), ("4", "line\nbreak"), ("5", "")]

    class Offsets:
        def __call__(self):
            def get(url):
                offset = int(url.rsplit("offset=", 1)[1])
                lines = ["id;name"]
                for rid, name in table[offset:offset + 2]:
                    cell = '"' + name.replace('"', '""') + '"' if any(c in name for c in ';"\n') else name
                    lines.append(f"{rid};{cell}")
                return 200, "\r\n".join(lines) + "\r\n"
            return get

    start = spark.createDataFrame([("sales.person", "https://erp.example.com/q?offset=0")], "source string, url string")
    rule = next_offset(lambda k: f"https://erp.example.com/q?offset={k}", 2)
    replies = fetch_pages(start, PageFetch(1, "table", Offsets(), lambda s: rule, sleep=no_sleep), 1)
    folder = land_csv_replies(replies, f"{scratch}/pages")
    got = {r["id"]: json.loads(r["content"])["name"] for r in decode_csv_pages(spark, folder, 2).collect()}
    assert got == {"1": "a;b", "2": "x", "3": 'q"uote', "4": "line\nbreak", "5": None}


def test_cursor_paging_fetch_and_decode(spark):
    from tidewater.sources.cursor_pages import cursor_replies
    from tidewater.sources.http import next_cursor

    # A made-up workspace query of five pages served two at a time.
    pages = [{"id": f"p{i}"} for i in range(5)]

    class Cursors:
        def __call__(self):
            def get(url):
                start = int(url.rsplit("start_cursor=", 1)[1]) if "start_cursor=" in url else 0
                more = start + 2 < len(pages)
                return 200, json.dumps({"results": pages[start:start + 2], "has_more": more, "next_cursor": str(start + 2)})
            return get

    start = spark.createDataFrame([("workspace.tasks", "https://ws.example.com/query")], "source string, url string")
    rule = next_cursor(lambda c: f"https://ws.example.com/query?start_cursor={c}")
    replies = fetch_pages(start, PageFetch(1, "cursor", Cursors(), lambda s: rule, sleep=no_sleep), 1)
    got = sorted(r["id"] for r in decode_cursor_replies(cursor_replies(replies)).collect())
    assert got == ["p0", "p1", "p2", "p3", "p4"]


def test_strided_offset_paging_gets_every_row(spark, scratch):
    from tidewater.sources.csv_pages import land_csv_replies
    from tidewater.sources.http import StridedOffsetFetch, fetch_offset_pages

    # A made-up sales table of 23 rows served in pages of 4.
    class Offsets:
        def __call__(self):
            def get(url):
                offset = int(url.rsplit("offset=", 1)[1])
                lines = ["id;name"] + [f"{i};n{i}" for i in range(offset, min(offset + 4, 23))]
                return 200, "\r\n".join(lines) + "\r\n"
            return get

    fetch = StridedOffsetFetch(1, "sales.person", lambda k: f"https://erp.example.com/q?offset={k}", 4, 3, Offsets(), sleep=no_sleep)
    replies = fetch_offset_pages(spark, fetch)
    folder = land_csv_replies(replies, f"{scratch}/pages")
    got = sorted(int(r["id"]) for r in decode_csv_pages(spark, folder, 4).collect())
    assert got == list(range(23))


def test_pages_that_lead_back_fail(spark):
    class Same:
        def __call__(self):
            return lambda url: (200, "{}")

    url = "https://api.example.com/rest/1/key/pages"
    start = spark.createDataFrame([("s", url)], "source string, url string")
    fetch = PageFetch(1, "list", Same(), lambda source: lambda status, body, page_no: url, sleep=no_sleep)
    with pytest.raises(Exception, match="lead back"):
        fetch_pages(start, fetch, 1).collect()
