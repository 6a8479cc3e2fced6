"""Audit jobs over the raw envelope tables.

They read every raw table of every origin, so each is one union of
per-table plans whose aggregates combine map-side before shuffling.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.envelope import failed
from tidewater.operators.sets import union_tagged
from tidewater.session import configure, read_table

RAW_TABLES = [
    "raw_sales_invoice",
    "raw_sales_customer",
    "raw_sales_person",
    "raw_sales_user",
    "raw_sales_domain",
    "raw_crm_deal",
    "raw_crm_company",
    "raw_crm_user",
    "raw_crm_userfield",
    "raw_ws_page",
]

# Check time stamped on audit rows when the caller gives none: the end of the
# day the bundled extract was taken.
DEFAULT_CHECKED_AT = dt.datetime(2025, 6, 25, 0, 0, 0, tzinfo=dt.timezone.utc)

# Whole values that count as empty in a payload profile (besides JSON null).
EMPTY_TEXTS = ("", "[]", "false")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_errors(tables: Mapping[str, DataFrame], checked_at: dt.datetime | None = None) -> DataFrame:
    """One row per failed envelope of every table, repeats kept.

    ``checked_at`` is stamped on every row; without one the current time is used.
    """
    stamp = F.lit(checked_at).cast("timestamp") if checked_at else F.current_timestamp()
    frames = []
    for name, raw in tables.items():
        doc = F.try_parse_json("content")
        frames.append(
            failed(raw).select(
                F.lit(name).alias("data_source"),
                stamp.alias("checked_at"),
                "id",
                F.try_variant_get(doc, "$.ERROR", "string").alias("message"),
                F.try_variant_get(doc, "$.URL", "string").alias("url"),
                F.try_variant_get(doc, "$.STATUS_CODE", "string").alias("status_code"),
            )
        )
    return _union(frames)


def tagged_union(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All envelope tables stacked, each row tagged with its ``table_name``."""
    return union_tagged({name: raw.select("id", "success", "content") for name, raw in tables.items()}, "table_name")


def envelope_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Envelope ids that break the primary-key rule, per raw table.

    One aggregate over the tagged union of all tables, so every table shares
    a single shuffle.
    """
    ids = tagged_union(tables).select("table_name", F.col("id").alias("key_value"))
    counts = ids.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))


def top_level_keys(raw: DataFrame) -> DataFrame:
    """Distinct top-level keys of the JSON object contents, compared exactly."""
    return raw.select(F.explode(F.json_object_keys("content")).alias("key")).distinct()


def payload_profile(tables: Mapping[str, DataFrame], relative_error: float = 0.01) -> DataFrame:
    """Per table and top-level key: presence, empty values and approximate distinct values.

    Distinct values are counted over each value's compact JSON text with a
    HyperLogLog sketch; like the counts, the sketches are combined map-side,
    so each (table, key) group moves one partial row per input partition
    however hot it is. All tables share one aggregate.
    """
    members = F.try_variant_get(F.try_parse_json("content"), "$", "map<string,variant>")
    entries = tagged_union(tables).select("table_name", F.explode(members).alias("key", "value"))
    empty = F.is_variant_null("value") | F.try_variant_get("value", "$", "string").isin(*EMPTY_TEXTS)
    return entries.groupBy("table_name", "key").agg(
        F.count(F.lit(1)).alias("present_rows"),
        F.sum(F.when(empty, 1).otherwise(0)).cast("long").alias("empty_rows"),
        F.approx_count_distinct(F.to_json("value"), relative_error).cast("double").alias("distinct_values"),
    )


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    configure(spark)
    return {name: read_table(spark, root, name) for name in RAW_TABLES}


def load_errors_job(spark: SparkSession, root: str, checked_at: dt.datetime = DEFAULT_CHECKED_AT) -> DataFrame:
    """Failed fetches of all raw tables under ``root``."""
    return load_errors(_raw_tables(spark, root), checked_at)


def key_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key violations of envelope ids of all raw tables under ``root``."""
    return envelope_key_violations(_raw_tables(spark, root))


def deal_key_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct top-level keys of the raw deal contents under ``root``."""
    configure(spark)
    return top_level_keys(read_table(spark, root, "raw_crm_deal"))


def payload_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payload profile of all raw tables under ``root``."""
    return payload_profile(_raw_tables(spark, root))


def table_health(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: envelopes, failed and unflagged fetches, distinct and repeated ids.

    Two aggregates over the tagged union of all tables: one per (table, id)
    to count copies, one per table over those counts. Both combine map-side,
    so a table or id holding most rows still moves one partial row per input
    partition.
    """
    per_id = tagged_union(tables).groupBy("table_name", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("success") == F.lit(False)).alias("failed"),
        F.count_if(F.col("success").isNull()).alias("unflagged"),
    )
    return per_id.groupBy("table_name").agg(
        F.sum("copies").cast("long").alias("envelopes"),
        F.sum("failed").cast("long").alias("failed"),
        F.sum("unflagged").cast("long").alias("unflagged"),
        F.count_if(F.col("id").isNotNull()).cast("long").alias("distinct_ids"),
        F.count_if(F.col("copies") > 1).cast("long").alias("repeated_ids"),
    )


def raw_table_health(spark: SparkSession, root: str) -> DataFrame:
    """Health of every raw table under ``root`` for the load report."""
    return table_health(_raw_tables(spark, root))
