"""Parent chains: roots, cycles and totals over everything below a node, by pointer jumping.

Each node starts with a pointer to its parent (or to itself when it is a
root). Every round joins the unresolved pointers with the current state, so
a pointer skips twice as far as in the round before: a chain of length d is
resolved in about log2(d) rounds of distributed joins. Resolved nodes leave
the working set. Nodes still unresolved after the bound are on, or lead
into, a cycle.

Both sides of every join grow with the number of nodes. They are merged from
shuffled parts on purpose: a side that is just small enough to be broadcast would
pass through the driver again in every round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import components
from tidewater.session import work_dir


def resolve_roots(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """Root and depth of every node of a forest given as ``(node, parent)``.

    A node is a root when its parent is NULL or not itself a node; depth is
    the number of parent steps to the root (0 for a root). Nodes whose chain
    revisits a node get NULL root and depth. Node ids must be unique.

    Every round writes only the nodes that were still unresolved to the session's
    shared folder, which keeps the plan short and lets a lost executor recompute from
    the last finished round.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "roots")
    nodes = edges.select(F.col(node).alias("__n"), F.col(parent).alias("__p"))
    known = nodes.select(F.col("__n").alias("__k"))
    linked = nodes.join(known.hint("merge"), nodes["__p"] == known["__k"], "left")
    is_root = F.col("__k").isNull()
    first = linked.select(
        F.col("__n").alias("n"),
        F.when(is_root, F.col("__n")).otherwise(F.col("__p")).alias("anc"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        is_root.alias("done"),
    )
    first.write.parquet(f"{folder}/round=0")

    latest = spark.read.parquet(f"{folder}/round=0")
    resolved, pending = latest.where("done"), latest.where("NOT done")
    left = pending.count()
    for step in range(1, math.ceil(math.log2(max(left, 1))) + 3):
        if pending.isEmpty():
            break
        target = resolved.unionByName(pending).select(
            F.col("n").alias("anc"), F.col("anc").alias("t_anc"), F.col("dist").alias("t_dist"), F.col("done").alias("t_done")
        )
        jumped = pending.drop("done").join(target.hint("merge"), "anc").select(
            "n", F.col("t_anc").alias("anc"), (F.col("dist") + F.col("t_dist")).alias("dist"), F.col("t_done").alias("done")
        )
        jumped.write.parquet(f"{folder}/round={step}")
        latest = spark.read.parquet(f"{folder}/round={step}")
        resolved, pending = resolved.unionByName(latest.where("done")), latest.where("NOT done")

    return resolved.unionByName(pending).select(
        F.col("n").alias(node),
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
    )


def cycles(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """``node, cycle`` for every node on a cycle of parents, ``cycle`` being its least node.

    Following parents for at least as many steps as there are nodes ends on a cycle
    from everywhere, and reaches every node of it. Nodes that lead to a root are left out first.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "cycles")
    endless = resolve_roots(edges, node, parent).where("root_id IS NULL").select(F.col(node).alias("n"))
    links = edges.select(F.col(node).alias("n"), F.col(parent).alias("p")).join(endless.hint("merge"), "n", "left_semi")
    links.write.parquet(f"{folder}/0")
    links = jumps = spark.read.parquet(f"{folder}/0")
    for step in range(1, math.ceil(math.log2(max(links.count(), 1))) + 1):
        further = jumps.select(F.col("n").alias("p"), F.col("p").alias("after"))
        jumps.join(further.hint("merge"), "p").select("n", F.col("after").alias("p")).write.parquet(f"{folder}/{step}")
        jumps = spark.read.parquet(f"{folder}/{step}")
    on_cycle = links.join(jumps.select(F.col("p").alias("n")).distinct().hint("merge"), "n", "left_semi")
    if on_cycle.isEmpty():
        return on_cycle.select("n", F.col("p").alias("cycle"))
    return components(on_cycle.select(F.col("n").alias("a"), F.col("p").alias("b"))).select(
        F.col("node").alias("n"), F.col("root").alias("cycle")
    )


def family_totals(rows: DataFrame, node: str, parent: str, sums: Sequence[str], least: Sequence[str] = ()) -> DataFrame:
    """For every node, the totals over itself and all nodes below it.

    ``sums`` are added up and of ``least`` the smallest value counts; NULLs are skipped, and a
    sum without values is 0. A parent that is no node is none. All nodes of a cycle have one
    another below them, so they get equal totals. Node ids must be unique.

    Each round looks twice as far down as the one before: the totals of all nodes within 2**k
    steps are joined with those of the nodes exactly 2**k steps below. So a tree of depth d
    takes about log2(d) rounds.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "families")
    values = [*sums, *least]
    known = rows.select(F.col(node).alias("n"), F.col(parent).alias("p"), *values)
    ids = known.select(F.col("n").alias("p"), F.lit(True).alias("is_node"))
    known = known.join(ids.hint("merge"), "p", "left").withColumn("p", F.when(F.col("is_node"), F.col("p"))).drop("is_node")
    known.write.parquet(f"{folder}/rows")
    known = spark.read.parquet(f"{folder}/rows")

    # Each cycle becomes one node without a parent.
    cycles(known, "n", "p").write.parquet(f"{folder}/cycles")
    joined = spark.read.parquet(f"{folder}/cycles")
    own = known.join(joined.hint("merge"), "n", "left").select(
        F.col("n").alias("member"), F.coalesce("cycle", "n").alias("n"), F.when(F.col("cycle").isNull(), F.col("p")).alias("p"), *values
    )
    above = joined.select(F.col("n").alias("p"), F.col("cycle").alias("above"))
    own = own.join(above.hint("merge"), "p", "left").withColumn("p", F.coalesce("above", "p")).drop("above")
    own.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    def merged() -> list[Column]:
        return [F.coalesce(F.sum(c), F.lit(0)).cast(known.schema[c].dataType).alias(c) for c in sums] + [F.min(c).alias(c) for c in least]

    members.groupBy("n").agg(F.max("p").alias("p"), *merged()).write.parquet(f"{folder}/0")
    state, step = spark.read.parquet(f"{folder}/0"), 0
    while not state.where("p IS NOT NULL").isEmpty():
        step += 1
        below = state.where("p IS NOT NULL").groupBy(F.col("p").alias("n")).agg(*merged())
        below = below.select("n", *[F.col(c).alias(f"below_{c}") for c in values])
        further = state.select(F.col("n").alias("p"), F.col("p").alias("after"))
        added = [(F.col(c) + F.coalesce(f"below_{c}", F.lit(0))).cast(known.schema[c].dataType).alias(c) for c in sums]
        added += [F.least(c, f"below_{c}").alias(c) for c in least]
        moved = state.join(below.hint("merge"), "n", "left").join(further.hint("merge"), "p", "left")
        moved.select("n", F.col("after").alias("p"), *added).write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
    return members.select("member", "n").join(state.drop("p").hint("merge"), "n").select(F.col("member").alias(node), *values)
