"""CRM contacts and leads over time and as people: change history and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.json import json_object, json_text
from tidewater.operators.components import components
from tidewater.operators.ordering import latest_per_key
from tidewater.operators.projection import DOC
from tidewater.plans import crm_replies
from tidewater.session import configure, read_table


def change_history(responses: DataFrame) -> DataFrame:
    """Every version of each record fetched one by one, with the keys that changed.

    Of several results in one run the last attempt's counts. Results are compared in
    the canonical text of their parsed form, whose object keys are sorted.
    """
    fetched = crm_replies.detail_results(responses).select(
        "source", json_text(F.col(DOC), "ID").alias("id"), "run_id", "attempt", "request_id", F.to_json(DOC).alias("content")
    )
    per_run = latest_per_key(fetched.where("id IS NOT NULL"), ["source", "id", "run_id"], ["attempt", "request_id"])
    runs = Window.partitionBy("source", "id").orderBy("run_id")
    before = F.lag("content").over(runs)
    versions = per_run.select("*", before.alias("before")).where("before IS NULL OR before != content")

    def members(text: str) -> Column:
        return F.transform_values(json_object(F.parse_json(text), "$"), lambda _, v: F.coalesce(F.to_json(v), F.lit("null")))

    compared = versions.select(
        "source", "id", F.row_number().over(runs).alias("version"), F.col("run_id").alias("valid_from_run"),
        F.lead("run_id").over(runs).alias("valid_to_run"), "content", "before",
        members("content").alias("new"), members("before").alias("old"),
    )
    keys = F.array_union(F.map_keys("new"), F.map_keys("old"))
    changed = F.filter(keys, lambda k: ~F.try_element_at("new", k).eqNullSafe(F.try_element_at("old", k)))
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_sort(changed))
    return compared.select(
        "source", "id", "version", "valid_from_run", "valid_to_run", changed.alias("changed_keys"), "content"
    )


PERSON_SOURCES = ["contact", "lead"]  # in the order in which a person's first record is chosen


def person_groups(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """The person behind each contact and lead, named by the person's first record.

    Records that share an e-mail address, or a phone number and a full name, are
    one person, and so are records linked through others. Each shared value links
    its records to the least of them, so a value that very many records share
    gives one link a record.
    """

    def plain(text: Column) -> Column:
        return F.nullif(F.lower(F.trim(text)), F.lit(""))

    columns = ("id", "name", "last_name", "emails", "phones")
    people = [
        df.select(F.struct(F.lit(rank).alias("rank"), "id").alias("node"), *columns[1:])
        for rank, df in enumerate([contacts, leads])
    ]
    records = people[0].unionByName(people[1])
    name, last_name = plain(F.col("name")), plain(F.col("last_name"))

    def by_phone(phone: Column) -> Column:
        digits = F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))
        return F.when(
            digits.isNotNull() & name.isNotNull() & last_name.isNotNull(),
            F.struct(digits.alias("value"), name.alias("name"), last_name.alias("last_name")),
        )

    def by_email(email: Column) -> Column:
        nothing = F.lit(None).cast("string")
        return F.when(
            plain(email).isNotNull(),
            F.struct(plain(email).alias("value"), nothing.alias("name"), nothing.alias("last_name")),
        )

    none = F.array().cast("array<struct<value:string,name:string,last_name:string>>")
    shared = F.concat(F.coalesce(F.transform("emails", by_email), none), F.coalesce(F.transform("phones", by_phone), none))
    values = records.select("node", F.explode(shared).alias("shared")).where("shared IS NOT NULL").distinct()
    first = values.groupBy("shared").agg(F.min("node").alias("b"))
    links = values.join(first, "shared").select(F.col("node").alias("a"), "b")
    itself = records.select(F.col("node").alias("a"), F.col("node").alias("b"))
    persons = components(links.unionByName(itself))
    sizes = persons.groupBy("root").agg(F.count(F.lit(1)).alias("records"))
    names = F.array(*[F.lit(s) for s in PERSON_SOURCES])
    return persons.join(sizes, "root").select(
        names[F.col("node.rank")].alias("source"),
        F.col("node.id").alias("id"),
        names[F.col("root.rank")].alias("person_source"),
        F.col("root.id").alias("person_id"),
        "records",
    )


def crm_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of CRM contacts and leads across the extraction runs under ``root``."""
    configure(spark)
    return change_history(read_table(spark, root, "api_responses"))


def crm_person_groups(spark: SparkSession, root: str) -> DataFrame:
    """CRM contacts and leads under ``root``, grouped by person."""
    return person_groups(crm_replies.crm_contacts(spark, root), crm_replies.crm_leads(spark, root))
