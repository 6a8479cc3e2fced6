"""Streaming upserts: any micro-batch split and a restart give the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidewater.plans import crm_replies, workspace
from tidewater.session import read_table
from tidewater.streaming import jobs


def split_into_files(df, folder, parts):
    """Split ``df`` into ``parts`` groups in a hashed order, one Arrow table each."""
    tagged = df.withColumn("__part", (F.abs(F.hash(F.concat_ws("|", *df.columns))) % parts).cast("int"))
    return [tagged.where(F.col("__part") == p).drop("__part").toArrow() for p in range(parts)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def stage(tables, folder, done):
    """Make the first ``done`` groups visible as single Parquet files in ``folder``."""
    root = folder.replace("file:", "")
    os.makedirs(root, exist_ok=True)
    for p, table in enumerate(tables[:done]):
        path = os.path.join(root, f"part-{p:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table, path)


def test_contacts_stream_equals_batch_with_restart(spark, sf001, scratch):
    replies = read_table(spark, sf001, "api_responses")
    parts = split_into_files(replies, scratch, 4)
    stage(parts, f"{scratch}/watched", 2)
    target, checkpoint = f"{scratch}/contacts", f"{scratch}/checkpoint"
    jobs.contacts_stream(spark, f"{scratch}/watched", target, checkpoint, max_files=1)
    stage(parts, f"{scratch}/watched", 4)
    final = jobs.contacts_stream(spark, f"{scratch}/watched", target, checkpoint, max_files=1)
    expected = crm_replies.contacts(replies)
    cols = ["id", "name", "last_name", "date_modify", "emails", "run_id"]
    assert rows(final.select(cols)) == rows(expected.select(cols))


def test_tasks_stream_equals_batch(spark, sf001, scratch):
    pages = read_table(spark, sf001, "raw_ws_page")
    stage(split_into_files(pages, scratch, 3), f"{scratch}/watched", 3)
    final = jobs.tasks_stream(spark, f"{scratch}/watched", f"{scratch}/tasks", f"{scratch}/cp", max_files=1)
    expected = workspace.tasks(pages)
    cols = ["page_id", "name", "status", "assignee_ids", "last_edited_time", "archived"]
    assert rows(final.select(cols)) == rows(expected.select(cols))


def test_error_log_restart_adds_no_row_twice(spark, sf001, scratch):
    deals = read_table(spark, sf001, "raw_crm_deal")
    parts = split_into_files(deals, scratch, 3)
    stage(parts, f"{scratch}/watched", 1)
    target, checkpoint = f"{scratch}/errors", f"{scratch}/cp"
    jobs.deal_errors_stream(spark, f"{scratch}/watched", target, checkpoint, max_files=1)
    stage(parts, f"{scratch}/watched", 3)
    jobs.deal_errors_stream(spark, f"{scratch}/watched", target, checkpoint, max_files=1)
    final = jobs.deal_errors_stream(spark, f"{scratch}/watched", target, checkpoint, max_files=1)
    assert rows(final) == rows(jobs.deal_fetch_errors(deals))
