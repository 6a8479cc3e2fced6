"""Streaming jobs over the raw and landed tables under a folder.

Each job consumes the whole table available at start (``availableNow``),
checkpointing under a fresh folder of the shared checkpoint folder, and
returns the resulting target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.envelope import failed
from tidewater.plans import crm_replies, workspace
from tidewater.session import configure, work_dir
from tidewater.streaming.upserts import stream_append, stream_upsert

CONTACT_VERSION = ["run_id", "attempt", "request_id"]


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def deal_fetch_errors(envelopes: DataFrame) -> DataFrame:
    """Failed deal envelopes as error-log rows."""
    doc = F.try_parse_json("content")
    return failed(envelopes).select(
        "id",
        F.try_variant_get(doc, "$.ERROR", "string").alias("message"),
        F.try_variant_get(doc, "$.URL", "string").alias("url"),
        F.try_variant_get(doc, "$.STATUS_CODE", "string").alias("status_code"),
    )


def contacts_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Curated contacts kept current from a reply table read as a stream."""
    return stream_upsert(
        spark, source, crm_replies.contact_versions, target, checkpoint, ["id"], CONTACT_VERSION, max_files
    )


def tasks_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Curated workspace tasks kept current from raw pages read as a stream."""
    return stream_upsert(spark, source, workspace.tasks, target, checkpoint, ["page_id"], None, max_files)


def deal_errors_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Error log of failed deal fetches appended from raw deals read as a stream."""
    return stream_append(spark, source, deal_fetch_errors, target, checkpoint, max_files)


def stream_contacts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the reply table under ``root`` into the curated contact table."""
    configure(spark)
    run = work_dir(spark, "stream_contacts")
    table = contacts_stream(spark, _path(root, "api_responses"), f"{run}/contacts", f"{run}/checkpoint")
    return table.select("id", "name", "last_name", "date_modify", "emails", "run_id")


def stream_task_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw page table under ``root`` into the curated task table."""
    configure(spark)
    run = work_dir(spark, "stream_tasks")
    table = tasks_stream(spark, _path(root, "raw_ws_page"), f"{run}/tasks", f"{run}/checkpoint")
    return table.select("page_id", "name", "status", "assignee_ids", "last_edited_time", "archived")


def stream_load_errors(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw deal table under ``root`` into an append-only error log."""
    configure(spark)
    run = work_dir(spark, "stream_deal_errors")
    return deal_errors_stream(spark, _path(root, "raw_crm_deal"), f"{run}/errors", f"{run}/checkpoint")
