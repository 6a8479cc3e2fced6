"""CRM models built from the landed reply table.

Per-record sources (contacts, leads) keep, per record id, the successful
reply of the latest run; list sources (activities, products) keep, per id,
the record from the latest run whose extract was accepted. Both equal
replaying the runs in ascending order with an upsert by id, but they are
computed as one ``max_by`` aggregate instead of one pass per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.cleaning import EMPTY, EMPTY_OR_FALSE, null_if, scrub
from tidewater.functions.json import document, is_object, json_subtree, pluck_or_null
from tidewater.functions.casts import json_int_array
from tidewater.operators.flatten import dynamic_flatten
from tidewater.operators.ordering import latest_per_key
from tidewater.operators.projection import DOC, Field, project, upper_key_fields
from tidewater.session import configure, read_table
from tidewater.sources import responses as R


def _values(key: str):
    return lambda doc: pluck_or_null(doc, key, "$.VALUE")


CONTACT_FIELDS = [
    Field("id", "bigint", key="ID"),
    Field("name", key="NAME", clean=(EMPTY,)),
    *upper_key_fields("LAST_NAME COMMENTS"),
    *upper_key_fields("DATE_CREATE DATE_MODIFY", "timestamp", clean=(EMPTY,)),
    Field("assigned_by_id", "bigint", key="ASSIGNED_BY_ID", clean=(EMPTY,)),
    *upper_key_fields("SOURCE_ID ADDRESS", clean=(EMPTY_OR_FALSE,)),
    Field("score", "boolean", key="UF_CRM_SCORE", clean=(EMPTY,)),
    Field("campaigns", expr=lambda doc: json_int_array(json_subtree(doc, "UF_CRM_CAMPAIGN"))),
    Field("emails", expr=_values("EMAIL")),
    Field("phones", expr=_values("PHONE")),
]

LEAD_FIELDS = [
    Field("id", "bigint", key="ID"),
    Field("title", key="TITLE"),
    Field("name", key="NAME", clean=(EMPTY,)),
    *upper_key_fields("LAST_NAME STATUS_ID"),
    Field("opportunity", "decimal", key="OPPORTUNITY", clean=(EMPTY,)),
    *upper_key_fields("DATE_CREATE DATE_MODIFY", "timestamp", clean=(EMPTY,)),
    Field("assigned_by_id", "bigint", key="ASSIGNED_BY_ID", clean=(EMPTY,)),
    Field("source_id", key="SOURCE_ID", clean=(EMPTY_OR_FALSE,)),
    Field("emails", expr=_values("EMAIL")),
    Field("phones", expr=_values("PHONE")),
    Field("webs", expr=_values("WEB")),
]

ACTIVITY_FIELDS = [
    Field("id", "bigint", key="ID"),
    Field("owner_id", "bigint", key="OWNER_ID", clean=(EMPTY,)),
    Field("owner_type_id", "int", key="OWNER_TYPE_ID", clean=(EMPTY,)),
    Field("type_id", "int", key="TYPE_ID", clean=(EMPTY,)),
    *upper_key_fields("PROVIDER_ID SUBJECT"),
    Field("completed", "boolean", key="COMPLETED", clean=(EMPTY,)),
    *upper_key_fields("START_TIME END_TIME DEADLINE", "timestamp_ntz", clean=(EMPTY,)),
    Field("responsible_id", "bigint", key="RESPONSIBLE_ID", clean=(EMPTY,)),
    Field("description", key="DESCRIPTION"),
    Field("result_status", "int", key="RESULT_STATUS", clean=(EMPTY,)),
    *upper_key_fields("CREATED LAST_UPDATED", "timestamp_ntz", clean=(EMPTY,)),
]

PRODUCT_CODE = scrub("#N/A", "false")

PRODUCT_FIELDS = [
    Field("id", "bigint", key="ID"),
    Field("name", key="NAME"),
    Field("price", "decimal", key="PRICE", clean=(EMPTY,)),
    Field("currency_id", key="CURRENCY_ID"),
    Field("active", "boolean", key="ACTIVE", clean=(EMPTY,)),
    Field("vat_included", "boolean", key="VAT_INCLUDED", clean=(null_if("", "false"),)),
    Field("vat_id", "int", key="VAT_ID", clean=(PRODUCT_CODE,)),
    Field("measure", "int", key="MEASURE", clean=(PRODUCT_CODE,)),
    Field("description", key="DESCRIPTION", clean=(scrub("[]", "false"),)),
    Field("section_id", "int", key="SECTION_ID", clean=(PRODUCT_CODE,)),
    Field("date_create", "timestamp", key="DATE_CREATE", clean=(EMPTY,)),
]


def detail_results(responses: DataFrame) -> DataFrame:
    """Successful per-record replies of every source with the record parsed once.

    A reply succeeds when its body is JSON with an object as ``result``; the
    HTTP status does not decide.
    """
    rows = responses.where((F.col("strategy") == "detail") & F.col("page_no").isNull())
    rows = rows.select("source", "run_id", "attempt", "request_id", document(F.col("body")).alias("__body"))
    rows = rows.withColumn(DOC, F.try_variant_get("__body", "$.result", "variant")).drop("__body")
    return rows.where(F.coalesce(is_object(F.col(DOC)), F.lit(False)))


def record_replies(responses: DataFrame, source: str) -> DataFrame:
    """Successful per-record replies of ``source`` (see :func:`detail_results`)."""
    return detail_results(responses.where(F.col("source") == source)).drop("source")


def record_versions(responses: DataFrame, source: str, fields: list[Field]) -> DataFrame:
    """Per record id, the winning successful reply with its version columns.

    The winner has the greatest ``(run_id, attempt, request_id)``; the
    version columns are kept so that merging two such tables keeps the
    same winner whatever order they are merged in.
    """
    typed = project(record_replies(responses, source), fields, keep=("run_id", "attempt", "request_id"))
    return latest_per_key(typed, ["id"], ["run_id", "attempt", "request_id"])


def latest_records(responses: DataFrame, source: str, fields: list[Field]) -> DataFrame:
    """Per record id, the successful reply of the greatest run_id (ties: attempt, request_id)."""
    return record_versions(responses, source, fields).select(*[f.name for f in fields], "run_id")


def contact_versions(responses: DataFrame) -> DataFrame:
    """Winning contact replies with their version columns (for incremental merges)."""
    return record_versions(responses, "crm.contact", CONTACT_FIELDS)


def list_records(responses: DataFrame, source: str, fields: list[Field]) -> DataFrame:
    """Per record id, the record of the greatest run_id whose extract was accepted."""
    docs = R.list_elements(responses.where(F.col("source") == source)).select("run_id", F.col("e").alias(DOC))
    typed = project(docs, fields, keep=("run_id",))
    return latest_per_key(typed, ["id"], ["run_id"]).select(*[f.name for f in fields], "run_id")


def contacts(responses: DataFrame) -> DataFrame:
    """Curated contacts: latest successful fetch per contact id."""
    return latest_records(responses, "crm.contact", CONTACT_FIELDS)


def leads(responses: DataFrame) -> DataFrame:
    """Curated leads: latest successful fetch per lead id; failures give no row."""
    return latest_records(responses, "crm.lead", LEAD_FIELDS)


def activities(responses: DataFrame) -> DataFrame:
    """Curated activities from accepted list extracts."""
    return list_records(responses, "crm.activity", ACTIVITY_FIELDS)


def products(responses: DataFrame) -> DataFrame:
    """Curated product catalogue from accepted list extracts."""
    return list_records(responses, "crm.product", PRODUCT_FIELDS)


def contact_touches(responses: DataFrame) -> DataFrame:
    """When each curated contact was last replaced by a later run.

    Replaying the contact upsert run by run, a record that replaces an
    existing row stamps it with its run's time (the least ``fetched_at`` of
    the run); a first insert leaves the stamp NULL. Per contact this is the
    time of its latest run when it was fetched successfully in two or more
    runs, else NULL.
    """
    typed = project(record_replies(responses, "crm.contact"), [CONTACT_FIELDS[0]], keep=("run_id",))
    per_id = typed.groupBy("id").agg(
        F.max("run_id").alias("run_id"), F.count_distinct("run_id").alias("runs")
    )
    run_times = responses.groupBy("run_id").agg(F.min("fetched_at").alias("run_at"))
    joined = per_id.join(run_times, "run_id", "left")
    return joined.select(
        "id", "run_id", F.when(F.col("runs") > 1, F.col("run_at")).cast("timestamp").alias("updated_at")
    )


STAGE_FIELDS = [
    Field("id", expr=lambda doc: F.col("id").cast("int")),
    Field("sort", "int", key="SORT", clean=(EMPTY,)),
    Field("name", key="NAME"),
    Field("status_id", key="STATUS_ID", clean=(EMPTY,)),
    Field("category_id", "int", key="CATEGORY_ID", clean=(EMPTY,)),
]

CATEGORY_FIELDS = [
    Field("id", expr=lambda doc: F.col("id").cast("int")),
    Field("name", key="NAME"),
    Field("sort", "int", key="SORT", clean=(EMPTY,)),
]


def enum_table(envelopes: DataFrame, fields: list[Field]) -> DataFrame:
    """Typed rows of decoded enum envelopes (the envelope id is the element id)."""
    return project(envelopes.select("id", F.parse_json("content").alias(DOC)), fields)


def _latest_enum(responses: DataFrame, source: str) -> DataFrame:
    replies = R.latest_reply(R.enum_replies(responses.where(F.col("source") == source)))
    return R.decode_enum(replies)


def deal_stages(responses: DataFrame) -> DataFrame:
    """Deal stages from the latest stage-list reply."""
    return enum_table(_latest_enum(responses, "crm.dealcategory.stage"), STAGE_FIELDS)


def deal_categories(responses: DataFrame) -> DataFrame:
    """Deal categories (funnels) from the latest category-list reply."""
    return enum_table(_latest_enum(responses, "crm.dealcategory"), CATEGORY_FIELDS)


def deal_fields(responses: DataFrame) -> DataFrame:
    """Typed catalogue of deal fields from the latest field-description reply."""
    replies = R.latest_reply(R.fields_replies(responses.where(F.col("source") == "crm.deal.fields")))
    entries = R.field_entries(replies).withColumn(DOC, F.parse_json("entry"))
    digits = F.col("field_name").rlike(r"^[0-9]+$")
    fallback = F.when(digits, F.col("field_name")).otherwise(F.col("pos").cast("string"))
    return project(
        entries,
        [
            Field("field_name", expr=lambda doc: F.col("field_name")),
            Field("id", expr=lambda doc: F.coalesce(F.try_variant_get(doc, "$.ID", "string"), fallback)),
            Field("type"),
            Field("title"),
            Field("is_multiple", "boolean", key="isMultiple"),
            Field("is_required", "boolean", key="isRequired"),
            Field("is_read_only", "boolean", key="isReadOnly"),
        ],
    )


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Every listed record whose final fetch failed, per run and source."""
    failed = R.decode_detail(responses).where(~F.col("success"))
    doc = F.parse_json("content")
    return failed.select(
        "run_id",
        "source",
        "id",
        F.try_variant_get(doc, "$.ERROR", "string").alias("message"),
        F.try_variant_get(doc, "$.URL", "string").alias("url"),
        F.try_variant_get(doc, "$.STATUS_CODE", "string").alias("status_code"),
        F.try_variant_get(doc, "$.DATA", "string").alias("data"),
        "attempts",
    )


def _responses(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, "api_responses")


def crm_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Curated contacts from the reply table under ``root``."""
    return contacts(_responses(spark, root))


def crm_leads(spark: SparkSession, root: str) -> DataFrame:
    """Curated leads from the reply table under ``root``."""
    return leads(_responses(spark, root))


def crm_activities(spark: SparkSession, root: str) -> DataFrame:
    """Curated activities from the reply table under ``root``."""
    return activities(_responses(spark, root))


def crm_products(spark: SparkSession, root: str) -> DataFrame:
    """Curated products from the reply table under ``root``."""
    return products(_responses(spark, root))


def contacts_touch(spark: SparkSession, root: str) -> DataFrame:
    """Last-replaced stamps of curated contacts from the reply table under ``root``."""
    return contact_touches(_responses(spark, root))


def crm_deal_stages(spark: SparkSession, root: str) -> DataFrame:
    """Deal stage dimension from the reply table under ``root``."""
    return deal_stages(_responses(spark, root))


def crm_deal_categories(spark: SparkSession, root: str) -> DataFrame:
    """Deal category dimension from the reply table under ``root``."""
    return deal_categories(_responses(spark, root))


def deal_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Deal field catalogue from the reply table under ``root``."""
    return deal_fields(_responses(spark, root))


def api_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """CRM error report from the reply table under ``root``."""
    return fetch_failures(_responses(spark, root))


def detail_fetch_decode(spark: SparkSession, root: str) -> DataFrame:
    """Per-record replies under ``root`` decoded to envelopes."""
    return R.decode_detail(_responses(spark, root))


def list_page_decode(spark: SparkSession, root: str) -> DataFrame:
    """List-page replies under ``root`` decoded to envelopes."""
    return R.decode_list(_responses(spark, root))


def enum_decode(spark: SparkSession, root: str) -> DataFrame:
    """Enumeration replies under ``root`` decoded to envelopes."""
    return R.decode_enum(_responses(spark, root))


def fields_decode(spark: SparkSession, root: str) -> DataFrame:
    """Field-description replies under ``root`` decoded to envelopes."""
    return R.decode_fields(_responses(spark, root))


def deal_fields_flat(responses: DataFrame) -> DataFrame:
    """Deal field descriptions of the latest reply, one text column per description key."""
    replies = R.latest_reply(R.fields_replies(responses.where(F.col("source") == "crm.deal.fields")))
    return dynamic_flatten(R.decode_fields(replies))


def deal_dynamic_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Flattened deal field descriptions from the reply table under ``root``."""
    return deal_fields_flat(_responses(spark, root))
