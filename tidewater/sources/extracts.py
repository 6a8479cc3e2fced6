"""Whole extracts followed through a recorded transport, with or without a cutoff in their requests.

An extract is what one address of a source sends from its first page to its last. It is
complete if every page has a reply with status 200 that holds a list of records, be it an
empty one. All extracts are followed at once by joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import document, json_text
from tidewater.operators.chains import follow
from tidewater.session import work_dir
from tidewater.sources.csv_replies import csv_records
from tidewater.sources.http import RetryPolicy
from tidewater.sources.recorded import next_request, request_text, sent_attempts
from tidewater.sources.responses import classify

EDITED = "last_edited_time"


def has_records() -> Column:
    """Whether a reply is a page with a list of records."""
    doc = document(F.col("reply_body"))
    key = F.when(F.col("strategy") == "cursor", F.try_variant_get(doc, "$.results", "array<variant>"))
    listed = F.coalesce(key, F.try_variant_get(doc, "$.result", "array<variant>")).isNotNull()
    table = F.col("reply_body").rlike(r"^[^<{\s]")  # CSV with a header line, not a page or a document with an error
    return F.coalesce((F.col("status") == 200) & F.when(F.col("strategy") == "offset", table).otherwise(listed), F.lit(False))


def openings(recorded: DataFrame) -> DataFrame:
    """The request that opens the extract of each address, without any cutoff: ``source, strategy, url, body``."""
    strategy, query = F.col("strategy"), F.regexp_replace("request_body", r"where true and \S+ >= date '[^']*'", "where true")
    body = F.when(strategy == "cursor", F.lit("{}")).when(strategy == "offset", query).otherwise(F.col("request_body"))
    first = F.struct(F.regexp_replace("url", r"FILTER\[>[^\]]*\]=[^&]*&", "").alias("url"), body.alias("body"))
    found = recorded.where("is_first").groupBy("source", "strategy", F.split_part("url", F.lit("?"), F.lit(1)).alias("address"))
    return found.agg(F.min(first).alias("first")).select("source", "strategy", "first.*")


def with_cutoff(opened: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Opening requests that ask only for records changed since their source's cutoff.

    ``cutoffs`` has one row per source: ``source, changed_key, since``. A source without
    ``changed_key`` or ``since`` is asked for everything.
    """
    day, key, strategy = F.date_format("since", "yyyy-MM-dd"), F.col("changed_key"), F.col("strategy")
    rule = F.concat(F.lit("where true and "), key, F.lit(" >= date '"), day, F.lit("'"))
    edited = F.struct(F.lit(EDITED).alias("timestamp"), F.struct(day.alias("on_or_after")).alias(EDITED))
    body = F.when(strategy == "offset", F.replace("body", F.lit("where true"), rule)).when(
        strategy == "cursor", F.to_json(F.struct(edited.alias("filter")))
    )
    rule = F.concat(F.lit("FILTER[>"), key, F.lit("]="), day, F.lit("&start="))
    url = F.when(strategy.isin("list", "detail"), F.replace("url", F.lit("start="), rule))
    asks = key.isNotNull() & day.isNotNull()
    changed = [F.when(asks, F.coalesce(new, name)).otherwise(F.col(name)).alias(name) for new, name in ((url, "url"), (body, "body"))]
    return opened.join(cutoffs, "source", "left").select("source", "strategy", *changed)


@dataclass
class Extracts:
    """Followed extracts.

    ``sent``: every recorded reply that a client gets if it asks, with its ``request`` and whether it ``is_last``.
    ``pages``: the pages asked for, with ``complete`` for their whole extract.
    """

    sent: DataFrame
    pages: DataFrame

    def page_records(self) -> DataFrame:
        """``source, strategy, address, id, content`` of every record on the pages of complete extracts; ids may be NULL."""
        pages = self.sent.where("is_last").join(self.pages.where("complete"), ["source", "strategy", "request"])
        columns = ["source", "strategy", "address"]
        doc = document(F.col("reply_body"))
        found = F.when(F.col("strategy") == "cursor", F.try_variant_get(doc, "$.results", "array<variant>"))
        found = F.coalesce(found, F.try_variant_get(doc, "$.result", "array<variant>"))
        listed = pages.where("strategy != 'offset'").select(*columns, F.explode(found).alias("r"))
        key = F.when(F.col("strategy") == "cursor", json_text(F.col("r"), "id")).otherwise(json_text(F.col("r"), "ID"))
        rows = csv_records(pages.where("strategy = 'offset'"), "reply_body", columns)
        row_text = F.to_json("record", {"ignoreNullFields": "false"})
        return listed.select(*columns, key.alias("id"), F.to_json("r").alias("content")).unionByName(
            rows.select(*columns, F.try_element_at("record", F.lit("id")).alias("id"), row_text.alias("content"))
        )

    def single_requests(self) -> DataFrame:
        """``source, id, request`` for each record that a complete ``detail`` extract lists."""
        listed = self.page_records().where("strategy = 'detail' AND id IS NOT NULL").select("source", "address", "id").distinct()
        url = F.concat(F.replace("address", F.lit(".list.json"), F.lit(".get.json?id=")), "id")
        return listed.select("source", "id", url.alias("request"))

    def replies(self) -> DataFrame:
        """Every reply that the extracts receive, failed ones and repeated attempts included."""
        asked = self.pages.select("source", "request").unionByName(self.single_requests().select("source", "request"))
        return self.sent.join(asked.distinct(), ["source", "request"], "left_semi")

    def envelopes(self) -> DataFrame:
        """The records of complete extracts as raw envelopes with their ``source``.

        A record that is fetched on its own has the content of its last reply, or an error document.
        """
        whole = self.page_records().where("strategy != 'detail'").select("source", "id", F.lit(True).alias("success"), "content")
        last = self.sent.where("is_last").select("source", "request", "url", "status", "reply_body")
        success, content = classify(F.col("reply_body"), F.coalesce("url", "request"), F.col("status"))
        single = self.single_requests().join(last, ["source", "request"], "left")
        return whole.unionByName(single.select("source", "id", success.alias("success"), content.alias("content")))


def follow_extracts(recorded: DataFrame, opened: DataFrame, policy: RetryPolicy = RetryPolicy()) -> Extracts:
    """Follow the extracts that ``opened`` (``source, strategy, url, body``) begins in a recording."""
    spark = recorded.sparkSession
    folder = work_dir(spark, "extracts")
    keyed = recorded.withColumn("request", request_text(F.col("url"), F.col("request_body")))
    keyed.join(sent_attempts(keyed, policy), "reply_id").write.parquet(f"{folder}/sent")
    sent = spark.read.parquet(f"{folder}/sent")

    node = F.struct("source", "strategy", "request").alias("node")
    last = sent.where("is_last").select("*", F.when(has_records(), next_request()).alias("next_request"))
    onward = F.struct("source", "strategy", F.col("next_request").alias("request"))
    links = last.select(node, F.when(F.col("next_request").isNotNull(), onward).alias("next"))
    starts = opened.select("source", "strategy", request_text(F.col("url"), F.col("body")).alias("request")).select(node)

    pages = follow(links, starts).select("node.*", F.regexp_extract("node.request", r"^[^? ]*", 0).alias("address"))
    good = sent.where("is_last").select("source", "strategy", "request", has_records().alias("good"))
    seen = pages.join(good, ["source", "strategy", "request"], "left")
    outcome = seen.groupBy("source", "address").agg(F.bool_and(F.coalesce("good", F.lit(False))).alias("complete"))
    pages.join(outcome, ["source", "address"]).write.parquet(f"{folder}/pages")
    return Extracts(sent, spark.read.parquet(f"{folder}/pages"))
