"""Changed and deleted records: what a source sends since its cutoff, and what it no longer has."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.replication import DEFAULT_AS_OF
from tidewater.session import configure, read_table, work_dir
from tidewater.sinks.tables import replace_table
from tidewater.sources.extracts import Extracts, follow_extracts, openings, with_cutoff


def cutoffs(config: DataFrame, as_of: dt.date) -> DataFrame:
    """``source, changed_key, since`` of every active source; ``since`` is NULL where everything is fetched.

    Where two active rows name one source, the one that reaches further back counts.
    """
    known = (F.col("days_interval") > 0) & F.col("updated_at_property").isNotNull()
    since = F.when(known, F.date_sub(F.lit(as_of), F.col("days_interval")))
    per_row = config.where("active").select(F.col("source_name").alias("source"), "updated_at_property", since.alias("since"))
    return per_row.groupBy("source").agg(
        F.min_by("updated_at_property", F.struct("since", "updated_at_property")).alias("changed_key"),
        F.when(F.bool_and(F.col("since").isNotNull()), F.min("since")).alias("since"),
    )


def fetch_changed(recorded: DataFrame, config: DataFrame, as_of: dt.date) -> Extracts:
    """Extract every active source from a recording, each asked only for what changed since its cutoff."""
    since = cutoffs(config, as_of)
    own = recorded.join(since, "source", "left_semi")
    return follow_extracts(own, with_cutoff(openings(own), since))


def changed_records_fetch(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Replies received when each source is asked for its changed records only; the records land as raw envelopes."""
    configure(spark)
    extracts = fetch_changed(read_table(spark, root, "later_replies"), read_table(spark, root, "sync_config"), as_of)
    replace_table(extracts.envelopes(), work_dir(spark, "changed_records"))
    return extracts.replies().select("reply_id", "source", "status", "reply_body")


def deleted_records(earlier: Extracts, later: Extracts) -> DataFrame:
    """``source, id`` of records that a source had in its earlier extracts and has no longer.

    Both must be whole extracts without a cutoff. A source counts only if every one of its
    extracts is complete on both sides, so a failed page never looks like a deletion.
    """

    def whole(extracts: Extracts) -> DataFrame:
        return extracts.pages.groupBy("source").agg(F.bool_and("complete").alias("whole")).where("whole").select("source")

    def present(extracts: Extracts) -> DataFrame:
        return extracts.page_records().where("id IS NOT NULL").select("source", "id")

    sources = whole(earlier).join(whole(later), "source")
    gone = present(earlier).join(sources, "source", "left_semi").distinct()
    return gone.join(present(later), ["source", "id"], "left_anti")


def remove_deleted(landed: DataFrame, deleted: DataFrame) -> DataFrame:
    """Landed envelopes without those of deleted records; envelopes without an id stay."""
    return landed.join(deleted, ["source", "id"], "left_anti").select(*landed.columns)


def deleted_records_sync(spark: SparkSession, root: str) -> DataFrame:
    """Records deleted between two full extracts, removed from the landed table of the earlier one."""
    configure(spark)
    active = read_table(spark, root, "sync_config").where("active").select(F.col("source_name").alias("source")).distinct()

    def full(table: str) -> Extracts:
        recorded = read_table(spark, root, table).join(active, "source", "left_semi")
        return follow_extracts(recorded, openings(recorded))

    with ThreadPoolExecutor(2) as pool:
        earlier, later = pool.map(full, ("recorded_replies", "later_replies"))
    warehouse = work_dir(spark, "deleted_records")
    landed = replace_table(earlier.envelopes(), f"{warehouse}/landed")
    deleted = replace_table(deleted_records(earlier, later), f"{warehouse}/deleted")
    replace_table(remove_deleted(landed, deleted), f"{warehouse}/landed")
    return deleted
