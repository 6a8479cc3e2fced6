"""Sink laws: replace, append, upsert by key, and failed writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators.envelope import ENVELOPE_SCHEMA
from tidewater.sinks.tables import (
    append_table,
    clustered_write,
    current_version,
    merge_batch,
    read_current,
    replace_table,
    upsert_table,
)

SCHEMA = "id int, v string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_replaces_by_key_and_is_idempotent(spark, scratch):
    target = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    batch = spark.createDataFrame([(2, "c"), (3, "d")], SCHEMA)
    replace_table(target, scratch)
    once = rows(upsert_table(batch, scratch, ["id"]))
    assert once == [(1, "a"), (2, "c"), (3, "d")]
    assert rows(upsert_table(batch, scratch, ["id"])) == once
    assert rows(upsert_table(spark.createDataFrame([], SCHEMA), scratch, ["id"])) == once


def test_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "a"), (1, "b")], SCHEMA)
    batch = spark.createDataFrame([(None, "c")], SCHEMA)
    assert rows(merge_batch(target, batch, ["id"])) == sorted([(None, "a"), (None, "c"), (1, "b")], key=repr)


def test_ordered_merge_is_split_independent(spark):
    a = spark.createDataFrame([(1, 2, "new"), (2, 1, "x")], "id int, run int, v string")
    b = spark.createDataFrame([(1, 1, "old"), (3, 1, "y")], "id int, run int, v string")
    ab = rows(merge_batch(a, b, ["id"], order=["run"]))
    ba = rows(merge_batch(b, a, ["id"], order=["run"]))
    assert ab == ba == [(1, 2, "new"), (2, 1, "x"), (3, 1, "y")]


def test_touch_marks_replaced_rows_only(spark):
    target = spark.createDataFrame([(1, "a", None), (2, "b", None)], "id int, v string, touched string")
    batch = spark.createDataFrame([(2, "c", None), (3, "d", None)], "id int, v string, touched string")
    merged = merge_batch(target, batch, ["id"], touch_column="touched", touch_time=F.lit("run-2"))
    assert rows(merged) == [(1, "a", None), (2, "c", "run-2"), (3, "d", None)]


def test_failed_write_keeps_previous_table(spark, scratch):
    replace_table(spark.createDataFrame([(1, "a")], SCHEMA), scratch)
    before = current_version(spark, scratch)
    failing = spark.createDataFrame([("x", "b")], "id string, v string").select(
        F.col("id").cast("int").alias("id"), "v"
    )
    with pytest.raises(Exception):
        upsert_table(failing, scratch, ["id"])
    assert current_version(spark, scratch) == before
    assert rows(read_current(spark, scratch)) == [(1, "a")]


def test_replace_with_empty_batch_keeps_schema(spark, scratch):
    replace_table(spark.createDataFrame([("1", True, "{}")], ENVELOPE_SCHEMA), scratch)
    empty = replace_table(spark.createDataFrame([], ENVELOPE_SCHEMA), scratch)
    assert empty.count() == 0
    assert read_current(spark, scratch).columns == ["id", "success", "content"]


def test_append_keeps_repeats(spark, scratch):
    batch = spark.createDataFrame([(1, "a"), (1, "a")], SCHEMA)
    append_table(batch, scratch)
    append_table(batch, scratch)
    append_table(spark.createDataFrame([], SCHEMA), scratch)
    assert rows(read_current(spark, scratch)) == [(1, "a")] * 4


def test_clustered_write_keeps_rows_and_prunes_files(spark, scratch):
    df = spark.range(0, 2000).select(
        (F.col("id") % 40).alias("tenant"), F.col("id").alias("n"), F.lit("x").alias("pad")
    )
    written = clustered_write(df, scratch, ["tenant", "n"], files=8)
    assert rows(written) == rows(df)
    files_for_tenant = written.where(F.col("tenant") == 3).select(F.input_file_name()).distinct().count()
    assert files_for_tenant < 8


def test_clustered_write_prunes_by_either_column(spark, scratch):
    df = spark.range(0, 20000).select((F.col("id") * 7 % 400).alias("tenant"), F.timestamp_seconds("id").alias("at"))
    df = df.union(spark.createDataFrame([(None, None), (3, None)], "tenant long, at timestamp"))
    written = clustered_write(df, scratch, ["tenant", "at"])
    assert rows(written) == rows(df)
    files = len(written.inputFiles())
    for chosen in (F.col("tenant") == 3, F.unix_seconds("at").between(5000, 5100)):
        assert written.where(chosen).select(F.input_file_name()).distinct().count() <= files / 2


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    from tidewater.sinks.tables import read_bucketed, upsert_bucketed

    first = spark.createDataFrame([(i, "a") for i in range(30)], SCHEMA)
    before = set(upsert_bucketed(first, scratch, ["id"], buckets=20).inputFiles())
    batch = spark.createDataFrame([(5, "b"), (7, "b"), (40, "c")], SCHEMA)
    out = upsert_bucketed(batch, scratch, ["id"])
    expected = sorted([(i, "a") for i in range(30) if i not in (5, 7)] + [(5, "b"), (7, "b"), (40, "c")], key=repr)
    assert rows(out) == expected
    new = set(out.inputFiles()) - before
    assert 1 <= len({f.split("bucket_of_20=")[1].split("/")[0] for f in new}) <= 3
    assert rows(upsert_bucketed(batch, scratch, ["id"])) == expected
    assert rows(upsert_bucketed(batch.limit(0), scratch, ["id"])) == expected
    assert rows(read_bucketed(spark, scratch, first.schema)) == expected


def test_upserted_table_is_an_ordinary_one(spark, scratch):
    from tidewater.sinks.tables import upsert_bucketed

    upsert_bucketed(spark.createDataFrame([(1, "a"), (2, "a")], SCHEMA), scratch, ["id"])
    upsert_bucketed(spark.createDataFrame([(2, "b")], SCHEMA), scratch, ["id"])
    assert rows(spark.read.parquet(scratch).select("id", "v")) == [(1, "a"), (2, "b")]


def test_failed_upsert_leaves_the_table_as_it_was(spark, scratch):
    from tidewater.sinks.tables import read_bucketed, upsert_bucketed

    first = spark.createDataFrame([(i, "a") for i in range(9)], SCHEMA)
    upsert_bucketed(first, scratch, ["id"])
    broken = first.select("id", F.when(F.col("id") < 8, F.lit("b")).otherwise(F.raise_error(F.lit("lost"))).alias("v"))
    with pytest.raises(Exception, match="lost"):
        upsert_bucketed(broken, scratch, ["id"])
    assert rows(read_bucketed(spark, scratch, first.schema)) == rows(first)


def test_ordered_upsert_keeps_the_latest_version(spark, scratch):
    from tidewater.sinks.tables import upsert_bucketed

    schema = "id int, run int, v string"
    upsert_bucketed(spark.createDataFrame([(1, 2, "new"), (1, 0, "oldest")], schema), scratch, ["id"], order=["run"])
    out = upsert_bucketed(spark.createDataFrame([(1, 1, "old"), (2, 1, "x")], schema), scratch, ["id"], order=["run"])
    assert rows(out) == [(1, 2, "new"), (2, 1, "x")]


def test_materialize_view_and_table(spark, scratch):
    from tidewater.sinks.tables import materialize

    df = spark.createDataFrame([(1, "a")], SCHEMA)
    materialize(df, "tw_model_view")
    assert rows(spark.table("tw_model_view")) == [(1, "a")]
    table = materialize(df, "tw_model_table", "table", scratch)
    assert rows(table) == rows(spark.table("tw_model_table")) == [(1, "a")]
    with pytest.raises(ValueError):
        materialize(df, "x", "table")


def test_union_tagged_keeps_repeats(spark):
    from tidewater.operators.sets import union_tagged

    a = spark.createDataFrame([(1, "x"), (1, "x")], SCHEMA)
    b = spark.createDataFrame([(2, "y")], SCHEMA)
    got = rows(union_tagged({"deal": a, "company": b}))
    assert got == sorted([("deal", 1, "x"), ("deal", 1, "x"), ("company", 2, "y")], key=repr)
