"""Offset-paged CSV replies of the sales database.

The sales API answers ``select * ... order by 1 LIMIT n OFFSET k`` with a
``;``-separated CSV page that has a header row. Pages are landed as files,
one folder per page (``<folder>/page_no=<k>/``), and decoded with Spark's
CSV reader, which handles quoted separators, doubled quotes and line breaks
inside quoted fields. Every value stays text; an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.envelope import envelope
from tidewater.operators.ordering import latest_per_key

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All landed CSV pages under ``folder`` with their ``page_no``."""
    return spark.read.options(**CSV_OPTIONS).csv(folder)


def pages_until_short(pages: DataFrame, page_size: int) -> DataFrame:
    """Rows of the pages up to and including the first page shorter than ``page_size``.

    Paging stops at the first short page; pages after it are ignored. Only
    one count per page is aggregated, and the stopping page number is read
    back as a single value.
    """
    counts = pages.groupBy("page_no").agg(F.count(F.lit(1)).alias("n"))
    last = counts.where(F.col("n") < page_size).agg(F.min("page_no")).first()[0]
    return pages if last is None else pages.where(F.col("page_no") <= F.lit(last))


def decode_csv_pages(spark: SparkSession, folder: str, page_size: int, id_column: str = "id") -> DataFrame:
    """Landed CSV pages to envelopes: one per data row, all values as text.

    Carriage returns are removed from every value; an empty field becomes a
    JSON null. The envelope id is the ``id_column`` field.
    """
    pages = pages_until_short(read_pages(spark, folder), page_size)
    fields = [c for c in pages.columns if c != "page_no"]
    values = [F.regexp_replace(F.col(c).cast("string"), "\r", "").alias(c) for c in fields]
    content = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return pages.select(*envelope(F.col(id_column), F.lit(True), content))


class PageFailed(RuntimeError):
    """A page of an offset extract did not end in a successful reply."""


def land_csv_replies(replies: DataFrame, folder: str) -> str:
    """Write landed CSV reply bodies as page files under ``folder`` for :func:`decode_csv_pages`.

    ``replies`` needs ``page_no``, ``attempt``, ``status`` and ``body``. Only
    the final attempt of each page is landed; a page whose final reply is
    not a 200 fails the extract instead of being read as data. Each page
    becomes one file in ``<folder>/page_no=<n>/``, written by Spark's
    committer, so a retried task never leaves a partial page behind.
    """
    final = latest_per_key(replies.select("page_no", "attempt", "status", "body"), ["page_no"], ["attempt"])
    bad = final.where(F.coalesce(F.col("status") != 200, F.lit(True))).select("page_no", "status").limit(5).collect()
    if bad:
        raise PageFailed(f"pages without a successful reply: {[tuple(r) for r in bad]}")
    (
        final.select("page_no", "body")
        .repartition("page_no")
        .write.partitionBy("page_no")
        .option("lineSep", "\n")
        .mode("errorifexists")
        .text(folder)
    )
    return folder
