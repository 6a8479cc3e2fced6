"""Task progress, customer retention and broken references against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tidewater.operators.hierarchy import family_totals, resolve_roots
from tidewater.plans import workspace

TASKS = "page_id string, parent_ids array<string>, done boolean, estimate int, due timestamp"


def plain_families(parents: dict) -> dict:
    """All members of every node's family, by following parents from each node."""
    family = defaultdict(set)
    for node in parents:
        seen, at = set(), node
        while at in parents and at not in seen:
            seen.add(at)
            family[at].add(node)
            at = parents[at]
    return family


def plain_progress(rows):
    by_id = {r[0]: r for r in rows}
    family = plain_families({r[0]: (r[1] or [None])[0] for r in rows})
    out = []
    for node in by_id:
        own = [by_id[m] for m in family[node]]
        left = [r for r in own if r[2] is not True]
        dues = [r[4] for r in left if r[4]]
        out.append((node, len(own), len(own) - len(left), sum(r[3] or 0 for r in own), sum(r[3] or 0 for r in left), min(dues, default=None)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_progress_counts_every_member_once(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        parent = f"t{i - 1}" if i % 50 else None  # chains of 50
        if i % 50 == 0 and i % 100 == 0 and i:
            parent = f"t{i + rng.randrange(50)}"  # closes a cycle
        if i > 250:
            parent = rng.choice(["t0", f"t{i}", "unknown", f"t{rng.randrange(300)}"])
        due = dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randrange(99)) if rng.random() < 0.5 else None
        rows.append((f"t{i}", [parent, "t5"] if parent else rng.choice([None, []]), rng.choice([True, False, None]), rng.choice([None, 1, 5]), due))
    got = workspace.progress(spark.createDataFrame(rows, TASKS).repartition(3))
    assert sorted(map(tuple, got.collect())) == plain_progress(rows)


def test_progress_of_the_workspace(spark, sf001):
    rows = [tuple(r) for r in workspace.workspace_tasks(spark, sf001).select("page_id", "parent_ids", "done", "estimate", "due").collect()]
    got = workspace.task_progress(spark, sf001)
    assert got.columns == ["page_id", "tasks", "done_tasks", "estimate", "open_estimate", "next_due"]
    assert sorted(map(tuple, got.collect())) == plain_progress(rows)
    assert workspace.progress(spark.createDataFrame([], TASKS)).count() == 0


def test_long_chains_keep_roots_and_totals(spark):
    edges = spark.createDataFrame([(i, i - 1 if i else None, 1) for i in range(1000)], "n long, p long, v long")
    roots = {r["n"]: (r["root_id"], r["depth"]) for r in resolve_roots(edges, "n", "p").collect()}
    assert roots == {i: (0, i) for i in range(1000)}
    assert {r["n"]: r["v"] for r in family_totals(edges, "n", "p", ["v"]).collect()} == {i: 1000 - i for i in range(1000)}


def test_chains_send_no_table_through_the_driver(spark):
    edges = spark.createDataFrame([(i, i - 1 if i % 40 else i + 20 if i % 80 else None, 1) for i in range(200)], "n long, p long, v long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast fails
    try:
        assert resolve_roots(edges, "n", "p").where("root_id IS NULL").count() == 80
        assert family_totals(edges, "n", "p", ["v"]).count() == 200
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
