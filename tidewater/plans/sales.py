"""Curated tables of the sales back office.

Sales envelopes carry flat database rows in which every value is a JSON
string or null. Each model is a same-name extract and strict cast of every
column; every envelope counts (the success flag is not checked) and one row
is kept per distinct content id. Secret columns (access tokens, password
hashes) are left out of the specs, so they never reach a curated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.ordering import one_per_key
from tidewater.operators.projection import Field, fields_from_ddl, fields_of, typed_projection
from tidewater.session import configure, read_table

INVOICE_FIELDS = [
    *fields_of("id id_customer", "bigint"),
    *fields_of("type nature status", "int"),
    Field("delivery_forecast", "timestamp_ntz"),
    Field("deadline", "int"),
    Field("client", "bigint"),
    Field("payment_method", "int"),
    *fields_of("value tax freight discount total_value advance", "decimal"),
    Field("automatic_freight", "boolean"),
    Field("id_user_creation", "bigint"),
    Field("time_creation", "timestamp_ntz"),
    Field("id_user_modification", "bigint"),
    Field("time_modification", "timestamp_ntz"),
    Field("id_invoice", "bigint"),
    Field("notes"),
    Field("automatic_discount", "boolean"),
    Field("discount_percentage", "decimal"),
    Field("tags", "text_array"),
    Field("integration_code"),
]

CUSTOMER_FIELDS = [
    Field("id", "bigint"),
    *fields_of("type status", "int"),
    Field("language"),
    Field("id_user_creation", "bigint"),
    Field("time_creation", "timestamp_ntz"),
    Field("id_user_modification", "bigint"),
    Field("time_modification", "timestamp_ntz"),
    Field("time_free", "timestamp_ntz"),
    Field("freight_type", "int"),
    Field("freight_configuration", "json"),
    Field("person", "bigint"),
    Field("invoice_notes"),
    Field("time_status", "timestamp_ntz"),
    Field("integration_type", "int"),
    Field("b2b_welcome_message"),
    Field("b2b_invite_mail", "int"),
    Field("b2b_show_only_active_collections", "boolean"),
    Field("manager", "bigint"),
    *fields_of("churn_request_time churn_confirm_time", "timestamp_ntz"),
    Field("churn_reason", "int_array"),
    *fields_of("billing_type payment_type cycle_type stage", "int"),
    Field("additional_data", "json"),
    Field("tags", "text_array"),
    *fields_of("url_b2b catalog_cover_text"),
]

PERSON_FIELDS = [
    Field("id", "bigint"),
    Field("type", "int"),
    *fields_of("company_name social_name registration_code"),
    *fields_of("time_creation time_modification", "timestamp_ntz"),
]

USER_FIELDS = [
    Field("id", "bigint"),
    Field("username"),
    *fields_of("status type", "int"),
    *fields_of("first_name last_name nick_name"),
    Field("birthday", "date"),
    Field("validated", "boolean"),
    *fields_of("last_access time_creation time_modification", "timestamp_ntz"),
    Field("is_admin", "boolean"),
]

DOMAIN_FIELDS = [
    Field("domain"),
    Field("value", "int"),
    *fields_of("language description short_description"),
    Field("time_creation", "timestamp_ntz"),
    Field("id_user_creation", "bigint"),
]


def curate(envelopes: DataFrame, fields: list[Field], key: str = "id") -> DataFrame:
    """Typed projection of sales envelopes with one row per content id."""
    return one_per_key(typed_projection(envelopes, fields), [key])


def invoices(raw: DataFrame) -> DataFrame:
    """Sales orders keyed by order id."""
    return curate(raw, INVOICE_FIELDS)


def customers(raw: DataFrame) -> DataFrame:
    """Tenants of the back office keyed by id, without the access token."""
    return curate(raw, CUSTOMER_FIELDS)


def persons(raw: DataFrame) -> DataFrame:
    """Legal entities of tenants keyed by id."""
    return curate(raw, PERSON_FIELDS)


def users(raw: DataFrame) -> DataFrame:
    """Staff users keyed by id, without the password hash."""
    return curate(raw, USER_FIELDS)


def domain_codes(raw: DataFrame) -> DataFrame:
    """The code dictionary: one row per envelope; it has no key of its own."""
    return typed_projection(raw, DOMAIN_FIELDS)


def sales_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Curated sales orders from the raw order table under ``root``."""
    configure(spark)
    return invoices(read_table(spark, root, "raw_sales_invoice"))


def sales_customers(spark: SparkSession, root: str) -> DataFrame:
    """Curated sales customers from the raw customer table under ``root``."""
    configure(spark)
    return customers(read_table(spark, root, "raw_sales_customer"))


def sales_persons(spark: SparkSession, root: str) -> DataFrame:
    """Curated legal entities from the raw person table under ``root``."""
    configure(spark)
    return persons(read_table(spark, root, "raw_sales_person"))


def sales_users(spark: SparkSession, root: str) -> DataFrame:
    """Curated staff users from the raw user table under ``root``."""
    configure(spark)
    return users(read_table(spark, root, "raw_sales_user"))


def sales_domain_codes(spark: SparkSession, root: str) -> DataFrame:
    """Typed code dictionary from the raw dictionary table under ``root``."""
    configure(spark)
    return domain_codes(read_table(spark, root, "raw_sales_domain"))


def curate_declared(raw: DataFrame, ddl: str, json_columns: tuple[str, ...] = (), key: str = "id") -> DataFrame:
    """Any back-office table declared by its Spark DDL schema, one row per ``key``.

    Every column is the same-name content key cast to its declared type, as
    for the built-in tables, so a further table needs only its schema.
    """
    return curate(raw, fields_from_ddl(ddl, json_columns), key)
