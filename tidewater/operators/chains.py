"""Following chains of requests, each of which is named by the reply before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_dir


def follow(links: DataFrame, starts: DataFrame) -> DataFrame:
    """``node, steps`` for every node on a chain from ``starts`` (column ``node``).

    ``links`` (``node``, ``next``) names at most one next node for each node. ``steps``
    counts the links from the nearest start. Every round doubles the length
    of a jump, so a chain of length d takes about log2(d) rounds of joins. A
    chain that leads back to itself ends there. A next node is returned even
    if it has no row of its own in ``links``.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "chains")
    starts.select("node", F.lit(0).cast("long").alias("steps")).distinct().write.parquet(f"{folder}/reached-0")
    links.select("node", "next").where("next IS NOT NULL").write.parquet(f"{folder}/jumps-0")
    step = 0
    while True:
        reached = spark.read.parquet(f"{folder}/reached-{step}")
        jumps = spark.read.parquet(f"{folder}/jumps-{step}")
        ahead = reached.join(jumps, "node").select(F.col("next").alias("node"), (F.col("steps") + 2**step).alias("steps"))
        new = ahead.groupBy("node").agg(F.min("steps").alias("steps")).join(reached, "node", "left_anti")
        new.write.parquet(f"{folder}/new-{step}")
        new = spark.read.parquet(f"{folder}/new-{step}")
        if new.isEmpty():
            return reached
        further = jumps.select(F.col("node").alias("next"), F.col("next").alias("after"))
        jumps.join(further, "next").select("node", F.col("after").alias("next")).write.parquet(f"{folder}/jumps-{step + 1}")
        reached.unionByName(new).write.parquet(f"{folder}/reached-{step + 1}")
        step += 1
