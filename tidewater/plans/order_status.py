"""Status log of sales orders: the curated log and the time spent in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.envelope import envelope
from tidewater.operators.ordering import one_per_key
from tidewater.operators.projection import Field, fields_of, typed_projection
from tidewater.session import configure, work_dir
from tidewater.sinks.tables import replace_table, upsert_bucketed
from tidewater.sources.csv_pages import PageFailed
from tidewater.sources.csv_replies import csv_records
from tidewater.sources.recorded import fetch_recorded

STATUS_LOG = "invoice.status_log"

STATUS_LOG_FIELDS = [
    *fields_of("id id_invoice", "bigint"),
    *fields_of("status_origin status_destiny", "int"),
    *fields_of("id_customer id_user_modification", "bigint"),
    Field("time_creation", "timestamp_ntz"),
    Field("origin"),
]


def log_envelopes(replies: DataFrame) -> DataFrame:
    """Landed CSV replies as raw envelopes; one page without a good reply fails the whole load."""
    last = Window.partitionBy("source", "url", "page_no").orderBy(F.col("attempt").desc())
    final = replies.select("source", "url", "page_no", "attempt", "status").withColumn("n", F.row_number().over(last))
    bad = final.where("n = 1 AND (status IS NULL OR status != 200)").select("page_no", "status").limit(5).collect()
    if bad:
        raise PageFailed(f"pages without a successful reply: {[tuple(r) for r in bad]}")
    record = F.col("record")
    content = F.to_json(record, {"ignoreNullFields": "false"})
    return csv_records(replies.where("status = 200")).select(*envelope(record["id"], F.lit(True), content))


def load_status_log(replies: DataFrame, warehouse: str) -> DataFrame:
    """Land the log's rows in ``<warehouse>/raw`` and upsert them by id into ``<warehouse>/curated``.

    Rows without an id stay in the raw table only. Loading the same replies again
    leaves the curated table as it is, and so does a load that fails.
    """
    raw = replace_table(log_envelopes(replies), f"{warehouse}/raw")
    entries = one_per_key(typed_projection(raw, STATUS_LOG_FIELDS).where("id IS NOT NULL"), ["id"])
    return upsert_bucketed(entries, f"{warehouse}/curated", ["id"])


def status_periods(log: DataFrame) -> DataFrame:
    """One row per unbroken stay of an order in a status, in order of time.

    Entries are compared within one order and day first, and then across the
    order's days by one row a day. So an order with a very long log spreads
    over tasks.
    """
    entries = log.where("id_invoice IS NOT NULL AND time_creation IS NOT NULL").select(
        "id_invoice", F.to_date("time_creation").alias("day"), "time_creation", "id", F.struct("status_destiny").alias("now")
    )
    days = Window.partitionBy("id_invoice").orderBy("day")
    in_day = Window.partitionBy("id_invoice", "day").orderBy("time_creation", "id")

    closing = entries.groupBy("id_invoice", "day").agg(F.max_by("now", F.struct("time_creation", "id")).alias("closing"))
    opening = closing.select("id_invoice", "day", F.lag("closing").over(days).alias("before_day"))
    seen = entries.withColumn("before", F.lag("now").over(in_day)).join(opening, ["id_invoice", "day"])
    before = F.coalesce("before", "before_day")
    starts = seen.where(before.isNull() | ~before["status_destiny"].eqNullSafe(F.col("now.status_destiny")))
    starts = starts.select("id_invoice", "day", "time_creation", "id", F.col("now.status_destiny").alias("status"))

    per_day = starts.groupBy("id_invoice", "day").agg(F.count(F.lit(1)).alias("n"), F.min("time_creation").alias("first_at"))
    around = per_day.select(
        "id_invoice",
        "day",
        F.coalesce(F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first_at").over(days).alias("next_day_at"),
    )
    numbered = starts.select("*", F.row_number().over(in_day).alias("n"), F.lead("time_creation").over(in_day).alias("next_at"))
    left_at = F.coalesce("next_at", "next_day_at")
    return numbered.join(around, ["id_invoice", "day"]).select(
        "id_invoice",
        (F.col("earlier") + F.col("n")).cast("int").alias("period_no"),
        "status",
        F.col("time_creation").alias("entered_at"),
        left_at.alias("left_at"),
        F.timestamp_diff("SECOND", F.col("time_creation"), left_at).alias("seconds"),
    )


def sales_status_log(spark: SparkSession, root: str) -> DataFrame:
    """Curated status log, loaded from the CSV replies recorded under ``root``."""
    configure(spark)
    return load_status_log(fetch_recorded(spark, root, STATUS_LOG), work_dir(spark, "status_log"))


def order_status_periods(spark: SparkSession, root: str) -> DataFrame:
    """How long each sales order stayed in each status, from the log recorded under ``root``."""
    return status_periods(sales_status_log(spark, root))
