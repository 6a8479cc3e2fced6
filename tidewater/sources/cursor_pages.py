"""Cursor-paged query replies of the workspace API.

Each landed reply records the cursor it was requested with
(``start_cursor``, NULL for the first request of a query) and its body
``{results: [...], has_more, next_cursor}``. Following the chain means:
start at the reply without a start cursor, then go to the reply requested
with its ``next_cursor`` while ``has_more`` is true. The chain is resolved
with distributed pointer jumping, not a driver loop, so a query with
millions of pages still decodes in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import document, json_text
from tidewater.operators.envelope import envelope
from tidewater.operators.hierarchy import resolve_roots


def chained_replies(replies: DataFrame, query_col: str = "query_id") -> DataFrame:
    """Replies reachable from each query's first reply by following cursors.

    ``replies`` needs ``query_col``, ``request_id``, ``start_cursor`` and
    ``body``. A reply's predecessor is the reply of the same query whose
    ``next_cursor`` is its start cursor and which says ``has_more``.
    """
    doc = document(F.col("body"))
    parsed = replies.select(
        query_col,
        "request_id",
        "start_cursor",
        F.try_variant_get(doc, "$.has_more", "boolean").alias("has_more"),
        F.try_variant_get(doc, "$.next_cursor", "string").alias("next_cursor"),
    )
    links = parsed.where(F.col("has_more") & F.col("next_cursor").isNotNull()).select(
        F.col(query_col).alias("__q"), F.col("request_id").alias("__prev"), F.col("next_cursor").alias("__cursor")
    )
    edges = parsed.join(
        links,
        (parsed[query_col] == links["__q"]) & (parsed["start_cursor"] == links["__cursor"]),
        "left",
    ).select("request_id", F.col("__prev").alias("prev_id"), "start_cursor")
    roots = resolve_roots(edges.select("request_id", "prev_id"), "request_id", "prev_id")
    firsts = parsed.where(F.col("start_cursor").isNull()).select(F.col("request_id").alias("root_id"))
    reached = roots.join(firsts, "root_id", "left_semi").select("request_id")
    return replies.join(reached, "request_id", "left_semi")


def decode_cursor_replies(replies: DataFrame, query_col: str = "query_id") -> DataFrame:
    """One envelope per result of the chained replies: id = the result's ``id``."""
    chained = chained_replies(replies, query_col)
    results = chained.select(
        F.explode(F.try_variant_get(document(F.col("body")), "$.results", "array<variant>")).alias("r")
    )
    return results.select(*envelope(json_text(F.col("r"), "id"), F.lit(True), F.to_json("r")))


def cursor_replies(responses: DataFrame, cursor_param: str = "start_cursor") -> DataFrame:
    """Landed cursor-paged replies in the shape :func:`decode_cursor_replies` reads.

    The query is the reply's ``(run_id, source)``; the start cursor is the
    ``cursor_param`` query parameter of its URL (absent on the first page).
    """
    cursor = F.nullif(F.regexp_extract("url", rf"[?&]{cursor_param}=([^&]*)", 1), F.lit(""))
    return responses.select(
        F.concat_ws("/", F.col("run_id").cast("string"), "source").alias("query_id"),
        "request_id",
        cursor.alias("start_cursor"),
        "body",
    )
