"""Fetching from a recorded transport: a table of what each API answered to each request.

An extract opens with one request per source and host. What follows
depends on the replies, as in a live extract:

* ``offset``: the next page, until one has fewer rows than asked for;
* ``cursor``: the page named by ``next_cursor`` while ``has_more`` is true;
* ``list`` and ``detail``: the page named by ``next``, until a page is empty;
* ``detail``: also every record listed on those pages, once.

Rate-limited and unavailable replies are sent again as a
:class:`~tidewater.sources.http.RetryPolicy` allows. Replies that no such
request asks for stay out. All extracts are followed at once by joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.json import document, json_text
from tidewater.operators.chains import follow
from tidewater.session import configure, read_table, work_dir
from tidewater.sources.csv_replies import row_count
from tidewater.sources.http import RESPONSE_SCHEMA, RetryPolicy
from tidewater.sources.responses import redact_url

NOT_RECORDED = "transport error: no reply is recorded"


def request_text(url: Column, body: Column) -> Column:
    """One text per request, whatever the spacing of its JSON body."""
    return F.concat_ws(" ", url, F.to_json(F.try_parse_json(body)))


def next_request() -> Column:
    """The request for the page after this one, NULL after the last."""
    url, sent, doc = F.col("url"), F.col("request_body"), document(F.col("reply_body"))
    limit = F.regexp_extract(sent, r"LIMIT (\d+) OFFSET (\d+)", 1).try_cast("long")
    offset = F.regexp_extract(sent, r"LIMIT (\d+) OFFSET (\d+)", 2).try_cast("long")
    later = F.regexp_replace(sent, F.lit(r"OFFSET \d+"), F.concat(F.lit("OFFSET "), (offset + limit).cast("string")))
    by_offset = F.when(row_count(F.replace("reply_body", F.lit("\r"), F.lit(""))) >= limit, request_text(url, later))
    cursor = json_text(doc, "next_cursor")
    more = F.try_variant_get(doc, "$.has_more", "boolean") & cursor.isNotNull()
    kept = F.try_variant_get(F.try_parse_json(sent), "$.filter", "variant").alias("filter")
    by_cursor = F.when(more, request_text(url, F.to_json(F.struct(kept, cursor.alias("start_cursor")))))
    start = json_text(doc, "next")
    filled = F.coalesce(F.size(F.try_variant_get(doc, "$.result", "array<variant>")) > 0, F.lit(True))
    by_start = F.when(
        start.isNotNull() & filled, request_text(F.regexp_replace(url, F.lit(r"start=\d+"), F.concat(F.lit("start="), start)), sent)
    )
    strategy = F.col("strategy")
    page = (
        F.when(strategy == "offset", by_offset)
        .when(strategy == "cursor", by_cursor)
        .when(strategy.isin("list", "detail"), by_start)
    )
    return F.when(F.col("status") == 200, page)


def sent_attempts(recorded: DataFrame, policy: RetryPolicy) -> DataFrame:
    """The attempts that a client with this policy sends, with ``is_last`` on each request's last one."""
    again = F.coalesce(F.col("status").isin(*policy.retry_on), F.lit(False))
    tries = Window.partitionBy("source", "request").orderBy("attempt", "reply_id")
    before = tries.rowsBetween(Window.unboundedPreceding, -1)
    slim = recorded.select("reply_id", "source", "request", "attempt", "status")
    sent = slim.withColumn("go_on", F.coalesce(F.bool_and(again).over(before), F.lit(True)))
    sent = sent.where(F.col("go_on") & (F.col("attempt") <= policy.max_retries + 1))
    return sent.select("reply_id", F.lead("reply_id").over(tries).isNull().alias("is_last"))


def replay(recorded: DataFrame, run_id: int = 1, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Land the replies of every extract in ``recorded``, one row per request and attempt.

    Columns are those of live fetching. ``page_no`` counts pages from 0 and is NULL for
    single records; ``fetched_at`` is NULL, since a recording names no time. A
    request without a recorded reply is landed as a failed one.
    """
    spark = recorded.sparkSession
    folder = work_dir(spark, "replay")
    keyed = recorded.withColumn("request", request_text(F.col("url"), F.col("request_body")))
    keyed.join(sent_attempts(keyed, policy), "reply_id").write.parquet(f"{folder}/sent")
    sent = spark.read.parquet(f"{folder}/sent")
    node = F.struct("source", "strategy", "request").alias("node")

    last = sent.where("is_last").select("*", next_request().alias("next_request"))
    onward = F.when(F.col("next_request").isNotNull(), F.struct("source", "strategy", F.col("next_request").alias("request")))
    pages = follow(last.select(node, onward.alias("next")), sent.where("is_first").select(node))
    pages = pages.select("node.*", F.col("steps").cast("int").alias("page_no"))

    listed = sent.where("is_last AND strategy = 'detail' AND status = 200").join(pages, ["source", "strategy", "request"])
    ids = F.try_variant_get(document(F.col("reply_body")), "$.result", "array<variant>")
    listed = listed.select("source", "strategy", "url", F.explode(ids).alias("record"))
    record_url = F.concat(F.regexp_replace("url", r"\.list\.json.*$", ".get.json?id="), json_text(F.col("record"), "ID"))
    records = listed.select("source", "strategy", record_url.alias("request"), F.lit(None).cast("int").alias("page_no"))
    asked = pages.unionByName(records.where("request IS NOT NULL").distinct())

    landed = asked.join(sent.drop("strategy"), ["source", "request"], "left")
    attempt = F.coalesce("attempt", F.lit(1))
    values = {
        "request_id": F.concat_ws("-", F.lit(run_id), "source", F.sha1("request"), attempt),
        "run_id": F.lit(run_id),
        "attempt": attempt,
        "url": redact_url(F.coalesce("url", F.split_part("request", F.lit(" "), F.lit(1)))),
        "body": F.when(F.col("reply_id").isNull(), F.lit(NOT_RECORDED)).otherwise(F.col("reply_body")),
        "fetched_at": F.lit(None),
    }
    return landed.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in RESPONSE_SCHEMA])


def fetch_recorded(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Land the replies of all active sources of the control table, or of one of them."""
    configure(spark)
    active = read_table(spark, root, "sync_config").where("active").select(F.col("source_name").alias("source")).distinct()
    recorded = read_table(spark, root, "recorded_replies")
    if source is not None:
        recorded = recorded.where(F.col("source") == source)
    return replay(recorded.join(active, "source", "left_semi"))


def live_api_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Replies of every active source, fetched from the recorded transport under ``root``."""
    return fetch_recorded(spark, root)
