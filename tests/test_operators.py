"""Lookups, key checks, ordering and hierarchy operators on small built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.hierarchy import resolve_roots
from tidewater.operators.keys import KeyViolation, key_violations, require_key
from tidewater.operators.lookups import attach_labels, left_lookup, scalar_lookup
from tidewater.operators.ordering import dense_row_number, latest_per_key, ordered_page, prefix_offsets


@pytest.mark.parametrize("few", [None, True, False])
def test_ordered_labels_keep_order_and_repeats(spark, few):
    rows = spark.createDataFrame(
        [(1, [3, 99, 1, 3]), (2, []), (3, None), (4, [99]), (5, [None, 7, 1])], "id int, codes array<int>"
    )
    dim = spark.createDataFrame([(1, "a"), (3, "c"), (7, "y"), (7, "x"), (7, None), (None, "n")], "code int, label string")
    got = dict(attach_labels(rows, "id", "codes", dim, "code", "label", ";", "labels", few).select("id", "labels").collect())
    assert got == {1: "c;a;c", 2: "", 3: "", 4: "", 5: "x;y;a"}
    assert {r["labels"] for r in attach_labels(rows, "id", "codes", dim.limit(0), "code", "label", ";", "labels", few).collect()} == {""}


def test_left_lookup_multiplies_and_keeps_unmatched(spark):
    rows = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id int, k int")
    dim = spark.createDataFrame([(10, "x"), (10, "y")], "key int, name string")
    got = sorted(left_lookup(rows, dim, "k", "key", {"label": "name"}, prefix="d").select("id", "label").collect())
    assert [tuple(r) for r in got] == [(1, "x"), (1, "y"), (2, None), (3, None)]


def test_scalar_lookup_none_one_and_two(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1)], "id int, k int")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux")], "key int, v string")
    got = dict(scalar_lookup(rows, dim, "k", "key", "v", "label").select("id", "label").collect())
    assert got == {1: None, 2: "one"}
    clash = spark.createDataFrame([(1, 2)], "id int, k int")
    with pytest.raises(Exception):
        scalar_lookup(clash, dim, "k", "key", "v", "label").collect()


def test_key_rules(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k int")
    primary = {r["k"]: r["occurrences"] for r in key_violations(df, ["k"]).collect()}
    unique = {r["k"]: r["occurrences"] for r in key_violations(df, ["k"], primary=False).collect()}
    assert primary == {1: 2, None: 2}
    assert unique == {1: 2}
    with pytest.raises(KeyViolation):
        require_key(df, ["k"])
    require_key(df.where(F.col("k") == 2), ["k"])


def test_dense_row_number_is_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("__mono", F.monotonically_increasing_id())
    numbered = dense_row_number(df, "__mono", "rn")
    got = sorted(r["rn"] for r in numbered.collect())
    assert got == list(range(1000))


def test_prefix_offsets_against_python(spark):
    rng = random.Random(7)
    rows = [(g, p, rng.randint(0, 5)) for g in ("a", "b") for p in range(0, 50, 1 + rng.randint(0, 2))]
    df = spark.createDataFrame(rows, "g string, p int, n int")
    got = {(r["g"], r["p"]): r["offset"] for r in prefix_offsets(df, ["g"], "p", "n", block=4).collect()}
    want, run = {}, {}
    for g, p, n in sorted(rows):
        want[(g, p)] = run.get(g, 0)
        run[g] = run.get(g, 0) + n
    assert got == want


def test_ordered_page_shallow_and_deep_agree(spark, monkeypatch):
    df = spark.createDataFrame([(i,) for i in [5, 3, None, 9, 1, 7, 2]], "id int")
    shallow = [r["id"] for r in ordered_page(df, "id", 2, 3).collect()]
    from tidewater.operators import ordering

    monkeypatch.setattr(ordering, "TOP_K_PAGE_LIMIT", 0)
    deep = sorted(r["id"] for r in ordering.ordered_page(df, "id", 2, 3).collect())
    assert shallow == [3, 5, 7]
    assert deep == [3, 5, 7]
    monkeypatch.undo()
    assert [r["id"] for r in ordered_page(df, "id", 5, 5).collect()] == [9, None]
    assert ordered_page(df, "id", 50, 5).count() == 0


def test_latest_per_key_picks_greatest_version(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, "a"), (1, 2, 1, "b"), (1, 2, 3, "c"), (2, 1, 1, "d")], "id int, run int, attempt int, v string"
    )
    got = dict(latest_per_key(df, ["id"], ["run", "attempt"]).select("id", "v").collect())
    assert got == {1: "c", 2: "d"}


def brute_roots(edges):
    parent = dict(edges)
    out = {}
    for node in parent:
        seen, cur, depth = {node}, node, 0
        while True:
            p = parent.get(cur)
            if p is None or p not in parent:
                out[node] = (cur, depth)
                break
            if p in seen:
                out[node] = (None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_roots_match_brute_force(spark):
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(300)]
    edges = []
    for i, n in enumerate(nodes):
        choice = rng.random()
        if choice < 0.2:
            edges.append((n, None))
        elif choice < 0.3:
            edges.append((n, f"missing{i}"))
        else:
            edges.append((n, rng.choice(nodes)))
    edges += [("c1", "c2"), ("c2", "c1"), ("c3", "c1"), ("self", "self")]
    df = spark.createDataFrame(edges, "node string, parent string")
    got = {r["node"]: (r["root_id"], r["depth"]) for r in resolve_roots(df, "node", "parent").collect()}
    assert got == brute_roots(edges)


def test_prefix_offsets_group_flag(spark):
    df = spark.createDataFrame(
        [("a", 0, 2, True), ("a", 1, 3, True), ("b", 0, 1, True), ("b", 5, 1, False), ("b", 9, 4, None)],
        "g string, p int, n int, ok boolean",
    )
    got = {(r["g"], r["p"]): (r["offset"], r["ok_all"]) for r in prefix_offsets(df, ["g"], "p", "n", block=4, all_of="ok").collect()}
    assert got == {("a", 0): (0, True), ("a", 1): (2, True), ("b", 0): (0, False), ("b", 5): (1, False), ("b", 9): (2, False)}


def test_broadcast_needs_a_proof(spark, sf0001):
    from tidewater.operators import lookups

    users = spark.read.parquet(f"{sf0001}/raw_crm_user.parquet").select("id")
    assert lookups.estimated_bytes(users) is not None
    assert lookups.is_small(users) is True
    assert lookups.is_small(users, max_rows=0) is False
    assert lookups.is_small(spark.read.parquet(f"{sf0001}/raw_crm_deal.parquet"), max_rows=10) is False
    assert lookups.is_small(users.where("id is not null"), limit=1) is False
    local = spark.createDataFrame([(1, "a")], "key int, v string")
    assert lookups.is_small(local) is False
    assert "broadcast" in lookups.small_side(users)._jdf.queryExecution().analyzed().toString().lower()


def test_deep_pages_follow_a_plain_sort(spark):
    from tidewater.operators.ordering import ordered_page

    n = 2_000_000
    rows = spark.range(0, n, 1, 8).select((F.col("id") * 1_000_003 % n).alias("id"))
    for offset in (500_000, 1_500_000):
        got = [r["id"] for r in ordered_page(rows, "id", offset, 50).collect()]
        assert sorted(got) == list(range(offset, offset + 50))


def test_text_behind_a_document_is_refused(spark):
    from tidewater.functions.json import document

    # Made-up reply bodies, some deliberately broken.
    good = ['{"result":{"ID":"1"}}', ' [1, {"a":"]"}] ', '"x"', "7"]
    bad = ['{"result":{"ID":"1"}}<html>', '{"a":1}]', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}] x', "", "<html>", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "body string")
    parsed = [r["j"] for r in rows.select(F.to_json(document(F.col("body"))).alias("j")).collect()]
    assert parsed == ['{"result":{"ID":"1"}}', '[1,{"a":"]"}]', '"x"', "7"] + [None] * len(bad)


def test_shared_folder_is_required_on_a_cluster(monkeypatch):
    from types import SimpleNamespace

    from tidewater.session import shared_dir

    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda *_: None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session)
