"""The API data source: pushed cutoffs, ranges read by several tasks, and slices of edit times."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tidewater.operators.projection import typed_projection
from tidewater.plans.order_status import STATUS_LOG, STATUS_LOG_FIELDS, sales_status_log
from tidewater.session import read_table
from tidewater.sources import api_source

UTC = dt.timezone.utc


def records(spark, root: str, recorded: str, source: str, **options):
    api_source.register(spark)
    chosen = {"transport": "tidewater.sources.api_source:recording", "recording": f"{root}/{recorded}.parquet", "source": source}
    return spark.read.format("api_records").options(**chosen, **options).load()


def address(spark, root: str, table: str, source: str) -> str:
    first = read_table(spark, root, table).where((F.col("source") == source) & F.col("is_first")).first()
    return first["url"].split("?")[0]


def test_status_log_is_read_by_one_task_per_range(spark, sf001):
    url = address(spark, sf001, "recorded_replies", STATUS_LOG)
    options = {"strategy": "offset", "url": url, "table": STATUS_LOG, "page_size": 100, "expected_rows": 700, "range_rows": 200}
    read = records(spark, sf001, "recorded_replies", STATUS_LOG, **options)
    assert read.rdd.getNumPartitions() == 4
    rows = typed_projection(read, STATUS_LOG_FIELDS).distinct().collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, sales_status_log(spark, sf001).collect()))


# Source: strategy, key of the change time, and a day for which the recording has requests with a cutoff.
CHANGED = {
    "person": ("offset", "time_modification", "where true and time_modification >= date '([^']*)'"),
    "crm.activity": ("list", "LAST_UPDATED", r"FILTER\[>LAST_UPDATED\]=([^&]*)"),
    "wiki_database": ("cursor", "last_edited_time", '"on_or_after":"([^"]*)"'),
}


@pytest.mark.parametrize("source", sorted(CHANGED))
def test_a_filter_on_the_change_time_alters_the_requests(spark, sf001, source):
    strategy, changed_key, cutoff = CHANGED[source]
    first = read_table(spark, sf001, "later_replies").where((F.col("source") == source) & F.col("is_first")).collect()
    days = {found[1] for r in first if (found := re.search(cutoff, r["url"] + (r["request_body"] or "")))}
    url = address(spark, sf001, "later_replies", source)
    options = {"strategy": strategy, "url": url, "table": source, "page_size": 100}
    everything = records(spark, sf001, "later_replies", source, **options, changed_key=changed_key)
    assert days and everything.count() > 0
    for day in days:
        since = f"changed_at > '{day}'"
        kept = sorted(r["id"] for r in everything.collect() if r["changed_at"] and r["changed_at"] > dt.datetime.fromisoformat(day))
        assert sorted(r["id"] for r in everything.where(since).collect()) == kept
    with pytest.raises(Exception, match="status 404"):  # the request for another day is not recorded
        everything.where("changed_at > '2025-01-07'").count()


class Workspace:
    """A made-up workspace database with pages of five records, each edited at a whole minute."""

    def __init__(self, edited: list[dt.datetime]):
        self.records = [{"id": str(i), "last_edited_time": at.isoformat()} for i, at in enumerate(edited)]

    def __call__(self, url: str, body: str) -> tuple[int, str]:
        asked = json.loads(body)
        rule = asked.get("filter", {})
        found = self.records
        for bound in [r["last_edited_time"] for r in rule.get("and", [rule] if rule else [])]:
            (name, at), = bound.items()
            found = [r for r in found if (api_source.instant(r["last_edited_time"]) >= api_source.instant(at)) == (name == "on_or_after")]
        start = int(asked.get("start_cursor", 0))
        more = start + 5 < len(found)
        return 200, json.dumps({"results": found[start : start + 5], "has_more": more, "next_cursor": str(start + 5) if more else None})


@pytest.mark.parametrize("since", [None, dt.datetime(2025, 3, 1, tzinfo=UTC)])
def test_slices_cover_every_record_once(monkeypatch, since):
    day = dt.datetime(2025, 1, 1, tzinfo=UTC)
    edited = [day + dt.timedelta(days=i // 3) for i in range(300)] + [day + dt.timedelta(days=40)] * 30 + [dt.datetime(1999, 1, 1, tzinfo=UTC)]
    monkeypatch.setattr(api_source, "transport", lambda options: Workspace(edited))
    reader = api_source.CursorReader({"url": "https://w.example.com/query", "changed_key": "last_edited_time", "slices": "12"})
    reader.since = since
    slices = [[row[0] for row in reader.read(p)] for p in reader.partitions()]
    assert len(slices) == 12
    assert max(map(len, slices)) < 150
    assert sorted(i for s in slices for i in s) == sorted(str(i) for i, at in enumerate(edited) if not since or at >= since)


def test_ranges_cover_all_rows():
    assert api_source.ranges(0, 100, 1000) == [(0, None)]
    assert api_source.ranges(950, 100, 450) == [(0, 400), (400, 800), (800, None)]
