"""Decode landed CRM HTTP replies into raw envelopes.

Fetching and decoding are separate steps. Fetching lands one row per HTTP
request in a response table
``(request_id, run_id, source, strategy, page_no, attempt, url, status, body,
fetched_at)``; the functions here turn that table into envelopes with
DataFrame operations only, so they run on archived replies as well as on a
fresh extract, and a rerun of a task never repeats a request.

Strategies:

* ``detail``: list pages name record ids; each id is then fetched on its own
  (with retries). One envelope per listed id, success or failure.
* ``list``: pages carry whole records; a run's extract of a source is
  rejected as a whole if any page is malformed.
* ``enum``: one unpaged array; ids fall back to the element position.
* ``fields``: one object keyed by field name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import document, is_numeric_zero, is_object, json_text
from tidewater.operators.ordering import prefix_offsets

def redact_url(url: Column) -> Column:
    """Replace the access token, the path segment after ``/rest/<digits>/``, by ``***``."""
    return F.regexp_replace(url, r"(/rest/[0-9]+/)[^/?#]*", "$1***")


def _doc(body: Column) -> Column:
    return document(body)


def _result(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.result", "variant")


def _result_array(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.result", "array<variant>")


def _array_of_objects(elements: Column) -> Column:
    return F.coalesce(F.forall(elements, is_object), F.lit(False)) & elements.isNotNull()


def page_is_valid(status: Column, body: Column, strategy: Column) -> Column:
    """Whether one list, enum or fields reply is usable.

    It must have status 200 and a JSON body whose ``result`` is an array of
    objects, or an object for the ``fields`` strategy.
    """
    doc = _doc(body)
    arr_ok = _array_of_objects(_result_array(doc))
    obj_ok = F.coalesce(is_object(_result(doc)), F.lit(False))
    shape_ok = F.when(strategy == "fields", obj_ok).otherwise(arr_ok)
    return F.coalesce((status == 200) & doc.isNotNull() & shape_ok, F.lit(False))


def classify(body: Column, url: Column, status: Column) -> tuple[Column, Column]:
    """``(success, content)`` of one per-record reply.

    A JSON body with a ``result`` member succeeds with that value as content.
    Other JSON fails with ``{ERROR: "no result", URL, STATUS_CODE}`` (URL
    redacted); a body that is not JSON, or NULL, fails with
    ``{ERROR: "invalid JSON", DATA}``. The HTTP status does not decide.
    """
    doc = _doc(body)
    result = _result(doc)
    no_result = F.to_json(
        F.struct(F.lit("no result").alias("ERROR"), redact_url(url).alias("URL"), status.alias("STATUS_CODE")),
        {"ignoreNullFields": "false"},
    )
    invalid = F.to_json(
        F.struct(F.lit("invalid JSON").alias("ERROR"), body.alias("DATA")), {"ignoreNullFields": "false"}
    )
    success = doc.isNotNull() & result.isNotNull()
    content = F.when(success, F.to_json(result)).when(doc.isNotNull(), no_result).otherwise(invalid)
    return success, content


def decode_detail(responses: DataFrame) -> DataFrame:
    """Per-record replies to envelopes: one row per ``(run_id, source, id)``.

    Records are the ``ID`` values listed in the result arrays of a run's list
    pages. A record's requests are the per-record rows whose url ends in
    ``id=<ID>``; the reply with the greatest attempt decides. A listed record
    that was never requested gives no row. ``attempts`` counts its requests.
    """
    detail = responses.where(F.col("strategy") == "detail")
    listed = (
        detail.where(F.col("page_no").isNotNull())
        .select("run_id", "source", F.explode(_result_array(_doc(F.col("body")))).alias("e"))
        .select("run_id", "source", json_text(F.col("e"), "$.ID").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    requests = detail.where(F.col("page_no").isNull()).select(
        "run_id",
        "source",
        F.regexp_extract("url", r"id=([^&=]*)$", 1).alias("id"),
        "attempt",
        "request_id",
        "url",
        "status",
        "body",
    )
    final = requests.groupBy("run_id", "source", "id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by(F.struct("url", "status", "body"), F.struct("attempt", "request_id")).alias("last"),
    )
    success, content = classify(F.col("last.body"), F.col("last.url"), F.col("last.status"))
    return listed.join(final, ["run_id", "source", "id"]).select(
        "run_id", "source", "id", success.alias("success"), content.alias("content"), "attempts"
    )


def list_extracts(responses: DataFrame) -> DataFrame:
    """Outcome of each ``(run_id, source)`` extract of the ``list`` strategy."""
    pages = responses.where(F.col("strategy") == "list")
    return pages.groupBy("run_id", "source").agg(
        F.bool_and(page_is_valid(F.col("status"), F.col("body"), F.col("strategy"))).alias("ok"),
        F.count(F.lit(1)).alias("pages"),
    )


def list_elements(responses: DataFrame) -> DataFrame:
    """Records of accepted list extracts as variants: ``(run_id, source, id, e)``.

    Pages of one ``(run_id, source)`` are ordered by ``page_no``; an element
    without ``ID`` takes its 0-based row number across the run's pages. Only one
    small row per page, with its size and validity, is shuffled to number the rows and to judge the
    extract; the result joins the pages by request, so their contents stay in place as
    long as it can be broadcast.
    """
    pages = responses.where(F.col("strategy") == "list")
    elements = F.coalesce(_result_array(_doc(F.col("body"))), F.array().cast("array<variant>"))
    valid = page_is_valid(F.col("status"), F.col("body"), F.col("strategy"))
    sized = pages.select("request_id", "run_id", "source", "page_no", valid.alias("valid"), F.size(elements).alias("n"))
    placed = prefix_offsets(sized, ["run_id", "source"], "page_no", "n", out="start", all_of="valid")
    accepted = placed.where(F.col("valid_all")).select("request_id", "start")
    rows = pages.select("request_id", "run_id", "source", "body").join(accepted, "request_id")
    rows = rows.select("run_id", "source", "start", F.posexplode(elements).alias("pos", "e"))
    row_no = (F.col("start") + F.col("pos")).cast("string")
    return rows.select("run_id", "source", F.coalesce(json_text(F.col("e"), "$.ID"), row_no).alias("id"), "e")


def decode_list(responses: DataFrame) -> DataFrame:
    """Whole-record list pages to envelopes, dropping every rejected extract."""
    return list_elements(responses).select(
        "run_id", "source", "id", F.lit(True).alias("success"), F.to_json(F.col("e")).alias("content")
    )


def _enum_id(e: Column, pos: Column) -> Column:
    raw = F.try_variant_get(e, "$.ID", "variant")
    text = json_text(e, "$.ID")
    fallback = text.isNull() | (text == "") | is_numeric_zero(raw)
    return F.when(fallback, pos.cast("string")).otherwise(text)


def enum_replies(responses: DataFrame) -> DataFrame:
    """Usable ``enum`` replies: status 200 and a JSON array as ``result``."""
    doc = _doc(F.col("body"))
    return responses.where(
        (F.col("strategy") == "enum") & (F.col("status") == 200) & _result_array(doc).isNotNull()
    )


def decode_enum(responses: DataFrame) -> DataFrame:
    """One envelope per element of each usable enum reply.

    The id is the element's ``ID`` as text unless it is missing, null, ``''``
    or the number 0; then it is the element's 0-based position.
    """
    replies = enum_replies(responses)
    rows = replies.select(
        "run_id", "source", "request_id", F.posexplode(_result_array(_doc(F.col("body")))).alias("pos", "e")
    )
    return rows.select(
        "run_id",
        "source",
        "request_id",
        _enum_id(F.col("e"), F.col("pos")).alias("id"),
        F.lit(True).alias("success"),
        F.to_json(F.col("e")).alias("content"),
    )


def fields_replies(responses: DataFrame) -> DataFrame:
    """Usable ``fields`` replies: status 200 and a JSON object as ``result``."""
    doc = _doc(F.col("body"))
    return responses.where(
        (F.col("strategy") == "fields")
        & (F.col("status") == 200)
        & F.coalesce(is_object(_result(doc)), F.lit(False))
    )


def _merge_id(entry_json: Column, key: Column) -> Column:
    """Entry object text with member ``ID = key`` added unless it has an ID."""
    id_member = F.to_json(F.struct(key.alias("ID")))
    has_id = F.try_variant_get(F.parse_json(entry_json), "$.ID", "variant").isNotNull()
    head = F.substring(id_member, F.lit(1), F.length(id_member) - F.lit(1))
    rest = F.substring(entry_json, F.lit(2), F.length(entry_json))
    added = F.when(entry_json == "{}", id_member).otherwise(F.concat(head, F.lit(","), rest))
    return F.when(has_id, entry_json).otherwise(added)


def field_entries(responses: DataFrame) -> DataFrame:
    """Entries of usable fields replies, in document order.

    Columns: run_id, source, request_id, fetched_at, pos, field_name, entry
    (the entry's JSON text). Key order comes from the reply text, since a
    parsed variant keeps its keys sorted.
    """
    replies = fields_replies(responses)
    keyed = replies.select(
        "run_id",
        "source",
        "request_id",
        "fetched_at",
        F.try_variant_get(_doc(F.col("body")), "$.result", "map<string,variant>").alias("members"),
        F.posexplode(F.json_object_keys(F.get_json_object("body", "$.result"))).alias("pos", "field_name"),
    )
    return keyed.select(
        "run_id", "source", "request_id", "fetched_at", "pos", "field_name",
        F.to_json(F.element_at("members", F.col("field_name"))).alias("entry"),
    )


def decode_fields(responses: DataFrame) -> DataFrame:
    """One envelope per entry of each usable fields reply.

    The id is the key when it is all digits, else the entry's 0-based
    position; the content is the entry plus ``ID = key`` (an inner ID wins).
    """
    entries = field_entries(responses)
    digits = F.col("field_name").rlike(r"^[0-9]+$")
    return entries.select(
        "run_id",
        "source",
        "request_id",
        "field_name",
        F.when(digits, F.col("field_name")).otherwise(F.col("pos").cast("string")).alias("id"),
        F.lit(True).alias("success"),
        _merge_id(F.col("entry"), F.col("field_name")).alias("content"),
    )


def latest_reply(replies: DataFrame) -> DataFrame:
    """The single reply with the greatest ``fetched_at`` (ties: greatest request_id).

    The choice is a one-row aggregate joined back on ``request_id``, so only
    one row is broadcast whatever the size of the reply table.
    """
    pick = replies.agg(F.max_by("request_id", F.struct("fetched_at", "request_id")).alias("request_id"))
    return replies.join(F.broadcast(pick), "request_id", "left_semi")
