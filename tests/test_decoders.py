"""Decoding landed replies into envelopes, on small reply tables built in the tests.

URLs, tokens and bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from tidewater.sources import responses as R

T0 = dt.datetime(2025, 6, 1, 0, 0, tzinfo=dt.timezone.utc)
BASE = "https://crm.example.net/rest/9/tok-made-up"


def reply_table(spark, rows):
    data = []
    for i, (run, source, strategy, page_no, attempt, url, status, body) in enumerate(rows):
        data.append((f"r{i}", run, source, strategy, page_no, attempt, url, status, body, T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(
        data,
        "request_id string, run_id bigint, source string, strategy string, page_no int, attempt int, "
        "url string, status int, body string, fetched_at timestamp",
    )


def test_enum_ids_fall_back_to_position(spark):
    body = json.dumps({"result": [{"ID": "9"}, {"ID": 0}, {}, {"ID": ""}, {"ID": "0"}]})
    df = reply_table(spark, [(1, "crm.x", "enum", None, 1, f"{BASE}/x.json", 200, body)])
    got = [r["id"] for r in R.decode_enum(df).orderBy("content").collect()]
    assert sorted(got) == sorted(["9", "1", "2", "3", "0"])


def test_field_ids_and_document_order(spark):
    body = '{"result":{"TITLE":{"type":"string"},"12":{"type":"enum"},"NAME":{"type":"x","ID":"inner"}}}'
    df = reply_table(spark, [(1, "crm.deal.fields", "fields", None, 1, f"{BASE}/f.json", 200, body)])
    rows = {r["field_name"]: r for r in R.decode_fields(df).collect()}
    assert {k: v["id"] for k, v in rows.items()} == {"TITLE": "0", "12": "12", "NAME": "2"}
    assert json.loads(rows["TITLE"]["content"]) == {"ID": "TITLE", "type": "string"}
    assert json.loads(rows["NAME"]["content"])["ID"] == "inner"


def test_detail_classification_and_retries(spark):
    listing = json.dumps({"result": [{"ID": "1"}, {"ID": "2"}, {"ID": "3"}, {"ID": "4"}]})
    rows = [
        (1, "crm.contact", "detail", 0, 1, f"{BASE}/crm.contact.list.json?start=0", 200, listing),
        (1, "crm.contact", "detail", None, 1, f"{BASE}/crm.contact.get.json?id=1", 429, None),
        (1, "crm.contact", "detail", None, 2, f"{BASE}/crm.contact.get.json?id=1", 503, "<html>busy</html>"),
        (1, "crm.contact", "detail", None, 3, f"{BASE}/crm.contact.get.json?id=1", 200, '{"result":{}}'),
        (1, "crm.contact", "detail", None, 1, f"{BASE}/crm.contact.get.json?id=2", 500, '{"error":"x"}'),
        (1, "crm.contact", "detail", None, 1, f"{BASE}/crm.contact.get.json?id=3", 200, "oops"),
    ]
    got = {r["id"]: r for r in R.decode_detail(reply_table(spark, rows)).collect()}
    assert set(got) == {"1", "2", "3"}
    assert (got["1"]["success"], got["1"]["attempts"], json.loads(got["1"]["content"])) == (True, 3, {})
    failure = json.loads(got["2"]["content"])
    assert got["2"]["success"] is False
    assert failure == {"ERROR": "no result", "URL": "https://crm.example.net/rest/9/***/crm.contact.get.json?id=2", "STATUS_CODE": 500}
    assert json.loads(got["3"]["content"]) == {"ERROR": "invalid JSON", "DATA": "oops"}
    assert all("tok-made-up" not in r["content"] for r in got.values())


def test_list_extract_rejected_as_a_whole(spark):
    good = json.dumps({"result": [{"ID": "1"}, {"X": "no id"}], "next": 2})
    tail = json.dumps({"result": [{"X": "also no id"}]})
    bad = json.dumps({"result": {"unexpected": "object"}})
    rows = [
        (1, "crm.product", "list", 0, 1, f"{BASE}/p?start=0", 200, good),
        (1, "crm.product", "list", 1, 1, f"{BASE}/p?start=2", 200, tail),
        (2, "crm.product", "list", 0, 1, f"{BASE}/p?start=0", 200, good),
        (2, "crm.product", "list", 1, 1, f"{BASE}/p?start=2", 200, bad),
    ]
    df = reply_table(spark, rows)
    out = R.decode_list(df).collect()
    assert {r["run_id"] for r in out} == {1}
    assert sorted(r["id"] for r in out) == ["1", "1", "2"]
    outcomes = {r["run_id"]: r["ok"] for r in R.list_extracts(df).collect()}
    assert outcomes == {1: True, 2: False}


def test_latest_reply_picks_one(spark):
    body = json.dumps({"result": [{"ID": "1"}]})
    rows = [(1, "s", "enum", None, 1, f"{BASE}/e", 200, body), (2, "s", "enum", None, 1, f"{BASE}/e", 200, body)]
    latest = R.latest_reply(reply_table(spark, rows)).collect()
    assert [r["run_id"] for r in latest] == [2]


def test_redaction(spark):
    df = spark.createDataFrame([(f"{BASE}/crm.deal.get.json?id=5",)], "u string")
    assert df.select(R.redact_url(df["u"])).first()[0] == "https://crm.example.net/rest/9/***/crm.deal.get.json?id=5"
