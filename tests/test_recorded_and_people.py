"""Recorded fetching, order status times, load rejects, customer activity, CRM history and person groups.

Expected values are worked out in plain Python, without the library.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from collections import defaultdict
from decimal import Decimal
from itertools import groupby

import pytest

from tidewater.operators.chains import follow
from tidewater.operators.components import components
from tidewater.plans import crm_people, crm_replies, order_status
from tidewater.session import read_table
from tidewater.sources import csv_replies, recorded
from tidewater.sources.csv_pages import PageFailed

RECORDED = (
    "reply_id long, source string, strategy string, is_first boolean, url string, request_body string, "
    "attempt int, status int, reply_body string"
)
LOG_HEADER = "id;id_invoice;status_origin;status_destiny;id_customer;id_user_modification;time_creation;origin\r\n"


def offset_page(reply_id, offset, body, status=200, attempt=1, size=2):
    """A made-up reply to one offset query of the status log."""
    query = json.dumps({"query": f"select * from log LIMIT {size} OFFSET {offset}", "separator": ";"})
    body = body if body is None else body.encode("utf-8").decode("latin-1")
    return (reply_id, "log", "offset", offset == 0, "https://s0.example.com/query", query, attempt, status, body)


def test_csv_lines_and_fields(spark):
    text = 'a;b;c\r\n;"x;""y""\r\nz"; pad \r\n1;;""\r\n"ação";NA;é'
    df = spark.createDataFrame([(text.encode("utf-8").decode("latin-1"),), ("a;b\r\n",)], "body string")
    rows = [r["record"] for r in csv_replies.csv_records(df).collect()]
    assert rows == [
        {"a": None, "b": 'x;"y"\nz', "c": " pad "},
        {"a": "1", "b": None, "c": None},
        {"a": "ação", "b": "NA", "c": "é"},
    ]
    long = "a;b\n" + ";".join(['"' + "q;\n" * 200_000 + '"', "x" * 500_000])
    (row,) = csv_replies.csv_records(spark.createDataFrame([(long,)], "body string")).collect()
    assert [len(v) for v in row["record"].values()] == [600_000, 500_000]
    with pytest.raises(Exception, match="does not fit its header"):
        csv_replies.csv_records(spark.createDataFrame([("a;b\n1;2;3",)], "body string")).collect()


def test_chains_stop_and_meet(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(40, 7), (90, 5), (91, None)], "node int, next int")
    starts = spark.createDataFrame([(1,), (91,)], "node int")
    found = {r["node"]: r["steps"] for r in follow(links, starts).collect()}
    assert found == {**{i: i - 1 for i in range(1, 41)}, 91: 0}


def test_replay_sends_only_what_a_client_would(spark):
    # Replies are made up for the test.
    crm_url = "https://crm.example.net/rest/1/token/x"
    rows = [
        offset_page(1, 0, "id\r\n1\r\n2\r\n"),
        offset_page(2, 2, "busy", status=503),
        offset_page(3, 2, "id\r\n3\r\n", attempt=2),
        offset_page(4, 2, "id\r\n9\r\n", attempt=3),
        offset_page(5, 4, "id\r\n8\r\n"),
        (6, "x", "detail", True, f"{crm_url}.list.json?start=0", None, 1, 200, '{"result":[{"ID":"1"},{"ID":"1"},{"ID":"2"}],"next":3}'),
        (7, "x", "detail", False, f"{crm_url}.list.json?start=3", None, 1, 200, '{"result":[]}'),
        (8, "x", "detail", False, f"{crm_url}.get.json?id=1", None, 1, 200, '{"result":{"ID":"1"}}'),
        (9, "x", "detail", False, f"{crm_url}.get.json?id=5", None, 1, 200, '{"result":{"ID":"5"}}'),
        (10, "c", "cursor", True, "https://w.example.com/q", "{}", 1, 200, '{"results":[],"next_cursor":"k","has_more":true}'),
        (11, "c", "cursor", False, "https://w.example.com/q", '{"start_cursor": "k"}', 1, 200, '{"results":[],"next_cursor":"m","has_more":false}'),
        (12, "c", "cursor", False, "https://w.example.com/q", '{"start_cursor": "m"}', 1, 200, '{"results":[]}'),
    ]
    got = recorded.replay(spark.createDataFrame(rows, RECORDED)).collect()
    assert sorted((r["source"], r["page_no"] if r["page_no"] is not None else -1, r["attempt"], r["status"] or 0) for r in got) == [
        ("c", 0, 1, 200), ("c", 1, 1, 200),
        ("log", 0, 1, 200), ("log", 1, 1, 503), ("log", 1, 2, 200),
        ("x", -1, 1, 0), ("x", -1, 1, 200), ("x", 0, 1, 200), ("x", 1, 1, 200),
    ]
    assert [r["body"] for r in got if r["status"] is None] == [recorded.NOT_RECORDED]
    assert not any("token" in r["url"] for r in got)
    assert len({r["request_id"] for r in got}) == len(got)


def test_failed_page_leaves_the_log_as_it_was(spark, scratch):
    good = [
        offset_page(1, 0, LOG_HEADER + "1;5;;2;1;;2024-01-01 10:00:00;ligação\r\n2;5;2;3;1;7;2024-01-02 10:00:00.5;NA\r\n"),
        offset_page(2, 2, LOG_HEADER + "2;5;2;3;1;7;2024-01-02 10:00:00.5;NA\r\n"),
    ]
    replies = recorded.replay(spark.createDataFrame(good, RECORDED))
    for _ in range(2):
        log = sorted(tuple(r) for r in order_status.load_status_log(replies, scratch).collect())
        assert log == [
            (1, 5, None, 2, 1, None, dt.datetime(2024, 1, 1, 10), "ligação"),
            (2, 5, 2, 3, 1, 7, dt.datetime(2024, 1, 2, 10, 0, 0, 500000), "NA"),
        ]
    bad = recorded.replay(spark.createDataFrame([good[0], offset_page(2, 2, "no", status=500)], RECORDED))
    with pytest.raises(PageFailed):
        order_status.load_status_log(bad, scratch)
    from tidewater.sinks.tables import read_bucketed

    schema = order_status.load_status_log(replies, scratch).schema
    assert read_bucketed(spark, f"{scratch}/curated", schema).count() == 2


def test_status_log_and_periods_of_the_recording(spark, sf001):
    pages = read_table(spark, sf001, "recorded_replies").where("source = 'invoice.status_log'").collect()
    by_offset = {int(json.loads(p["request_body"])["query"].rsplit(" ", 1)[1]): p["reply_body"] for p in pages}
    want, offset = {}, 0
    while True:
        text = by_offset[offset].replace("\r", "").encode("latin-1").decode("utf-8")
        rows = list(csv.DictReader(io.StringIO(text, newline=""), delimiter=";"))
        want |= {int(r["id"]): r for r in rows}
        if len(rows) < 100:
            break
        offset += 100

    def number(text):
        return int(text) if text else None

    log = order_status.sales_status_log(spark, sf001)
    got = {r["id"]: r for r in log.collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        w = want[key]
        assert all(r[c] == number(w[c]) for c in log.columns[:-2])
        assert r["time_creation"] == dt.datetime.fromisoformat(w["time_creation"]) and r["origin"] == (w["origin"] or None)

    expected = []
    entries = [r for r in got.values() if r["id_invoice"] is not None and r["time_creation"] is not None]
    entries.sort(key=lambda r: (r["id_invoice"], r["time_creation"], r["id"]))
    for order, rows in groupby(entries, key=lambda r: r["id_invoice"]):
        stays = [(status, next(stay)["time_creation"]) for status, stay in groupby(rows, key=lambda r: r["status_destiny"])]
        for n, (status, at) in enumerate(stays, 1):
            left = stays[n][1] if n < len(stays) else None
            expected.append((order, n, status, at, left, left and int((left - at).total_seconds())))
    assert sorted(map(tuple, order_status.status_periods(log).collect()), key=lambda r: r[:2]) == expected


REPLIES = "source string, strategy string, page_no int, run_id long, attempt int, request_id string, body string"


def test_change_history(spark):
    # Replies are made up for the test.
    def reply(run, result, attempt=1, request="r"):
        return ("crm.lead", "detail", None, run, attempt, request, result if isinstance(result, str) else json.dumps({"result": result}))

    rows = [
        reply(1, {"ID": "1", "A": [1, 2], "B": {"x": 1, "y": 2}}),
        reply(2, '{"result": {"B": {"y": 2, "x": 1},  "A": [1,2], "ID": "1"}}'),
        reply(3, {"ID": "1", "A": [2, 1], "B": {"x": 1, "y": 2}, "é": None, "Z": 1}),
        reply(3, {"ID": "1", "A": []}, attempt=0),
        reply(4, "<html>"),
        reply(5, {"ID": "1", "A": [1, 2], "B": {"x": 1, "y": 2}}),
        reply(5, {"ID": None}), reply(5, {"A": 1}), reply(1, {"ID": 2}),
    ]
    got = crm_people.change_history(spark.createDataFrame(rows, REPLIES)).collect()
    assert sorted(tuple(r)[1:6] for r in got) == [
        ("1", 1, 1, 3, []), ("1", 2, 3, 5, ["A", "Z", "é"]), ("1", 3, 5, None, ["A", "Z", "é"]), ("2", 1, 1, None, []),
    ]


def least_linked(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_long_chains_and_random_links(spark):
    rng = random.Random(5)
    chain = rng.sample(range(3000), 600)
    pairs = list(zip(chain, chain[1:])) + [(5000 + rng.randrange(900), 5000 + rng.randrange(900)) for _ in range(500)]
    nodes = {n for p in pairs for n in p}
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(pairs, "a int, b int")).collect()}
    assert got == least_linked(nodes, pairs)
    assert components(spark.createDataFrame([], "a int, b int")).count() == 0


PERSON = "id long, name string, last_name string, emails array<string>, phones array<string>"


def test_person_groups(spark):
    contacts = spark.createDataFrame([
        (3, "Ana", "Lima", [" A@x.example "], None), (4, "ana ", "LIMA", None, ["+55 (1) 2"]), (5, None, "Lima", ["", None], ["5512"]),
    ], PERSON)
    leads = spark.createDataFrame([
        (1, "Ana", "Lima", ["a@X.example", "b@x.example"], ["55-12", ""]), (2, "B", "", ["c@x.example"], ["5512"]), (3, "", "", [], [None]),
    ], PERSON)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in crm_people.person_groups(contacts, leads).collect()}
    ana = ("contact", 3, 3)
    assert got == {
        ("contact", 3): ana, ("contact", 4): ana, ("lead", 1): ana,
        ("contact", 5): ("contact", 5, 1), ("lead", 2): ("lead", 2, 1), ("lead", 3): ("lead", 3, 1),
    }


def test_person_groups_of_the_tables(spark, sf001):
    contacts, leads = crm_replies.crm_contacts(spark, sf001), crm_replies.crm_leads(spark, sf001)
    shared, nodes = defaultdict(list), []
    for rank, df in enumerate([contacts, leads]):
        for r in df.collect():
            nodes.append((rank, r["id"]))
            name = tuple((r[c] or "").strip(" ").lower() for c in ("name", "last_name"))
            for e in r["emails"] or []:
                if e and e.strip(" "):
                    shared[e.strip(" ").lower()].append(nodes[-1])
            for p in r["phones"] or []:
                digits = "".join(c for c in p or "" if c in "0123456789")
                if digits and all(name):
                    shared[(digits, name)].append(nodes[-1])
    want = least_linked(nodes, [(group[0], n) for group in shared.values() for n in group])
    got = crm_people.person_groups(contacts, leads).collect()
    rank = {"contact": 0, "lead": 1}
    assert {(rank[r[0]], r[1]): (rank[r[2]], r[3]) for r in got} == want and len(got) == len(nodes)
