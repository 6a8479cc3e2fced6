"""Groups of rows that are linked to one another, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_dir


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a``, ``b``), the root being its component's least node.

    Nodes can be of any type that sorts. Every round offers each node, and the root it
    points to, the least root found behind its links; whole groups therefore
    join at once, and a long chain takes a number of rounds close to the
    logarithm of its length. Rounds are written to the shared folder, so a
    lost executor repeats only the current one, and nothing but the
    question whether a root has changed comes back to the driver; joins are merged from
    shuffled parts, since a broadcast would take a side through it in every round. Links of a node to
    itself only make it known.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    links.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")).write.parquet(f"{folder}/0")
    step = 0
    while True:
        roots = spark.read.parquet(f"{folder}/{step}")
        tops = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        known = roots.join(tops.hint("merge"), "root").select("node", "root", "top")
        behind = links.join(known.select(F.col("node").alias("b"), F.col("top").alias("offer")).hint("merge"), "b")
        offers = behind.groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer")).join(known.hint("merge"), "node")
        least = F.least("root", "top", "offer")
        to_roots = offers.groupBy(F.col("root").alias("node")).agg(F.min("offer").alias("to_root"))
        moved = offers.select("node", "root", least.alias("least")).join(to_roots.hint("merge"), "node", "left")
        found = F.least("least", F.coalesce("to_root", "least"))
        step += 1
        moved.select("node", found.alias("root"), (found < F.col("root")).alias("moved")).write.parquet(f"{folder}/{step}")
        done = spark.read.parquet(f"{folder}/{step}")
        if done.where("moved").isEmpty():
            return done.select("node", "root")
