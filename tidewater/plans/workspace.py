"""Workspace models: task and wiki pages, their people and property catalogue.

Pages of several databases share one raw table and are told apart by
``parent.database_id``. Properties are decoded by their inner id and
declared kind (see :mod:`tidewater.functions.properties`). Each page is
parsed once (see :func:`_pages_of`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json import json_object, json_text
from tidewater.functions.properties import PropertyIndex, decode
from tidewater.operators.envelope import successful
from tidewater.operators.hierarchy import family_totals, resolve_roots
from tidewater.operators.ordering import one_per_key
from tidewater.operators.projection import DOC, STORED, parsed
from tidewater.session import configure, read_table

TASK_DATABASE = "3f2a9c1e-5b7d-4e21-9a0c-7d1e2b3c4a50"
WIKI_DATABASE = "8c1d0e2f-6a4b-4c3d-8e9f-0a1b2c3d4e5f"

# Task columns decoded from properties: (column, property id, kind).
TASK_PROPERTIES = [
    ("name", "title", "title"),
    ("status", "st%3Au", "status"),
    ("priority", "pr%7Bi", "select"),
    ("tags", "tg%40s", "multi_select"),
    ("requester_ids", "%3ErQ", "people"),
    ("assignee_ids", "as%5Eg", "people"),
    ("tester_ids", "ts%25t", "people"),
    ("due", "du%3De", "date"),
    ("estimate", "es%3Ft", "number"),
    ("done", "dn%21e", "checkbox"),
    ("link", "lk%2Fn", "url"),
    ("parent_ids", "pa%26r", "relation"),
    ("subtask_ids", "sb%2Ct", "relation"),
    ("elapsed", "el%3Bp", "formula_number"),
    ("notes", "nt%60s", "rich_text"),
    ("task_no", "id%7Cn", "unique_id"),
    ("points", "pt%2Bs", "rollup_number"),
]

# Wiki columns decoded from properties: (column, property id, kind).
WIKI_PROPERTIES = [
    ("title", "title", "title"),
    ("owner_ids", "ow%3An", "people"),
    ("area", "ar%7Ba", "select"),
    ("verification_state", "vf%40y", "verification_state"),
    ("verified_from", "vf%40y", "verification_start"),
    ("verified_until", "vf%40y", "verification_end"),
    ("verified_by", "vf%40y", "verification_by"),
    ("tags", "wt%40g", "multi_select"),
    ("last_edited", "le%3Dd", "last_edited_time"),
    ("created_by", "wc%24b", "created_by"),
]

# People-valued properties per database: (database id, property id).
PEOPLE_PROPERTIES = [
    (TASK_DATABASE, "%3ErQ"),
    (TASK_DATABASE, "as%5Eg"),
    (TASK_DATABASE, "ts%25t"),
    (WIKI_DATABASE, "ow%3An"),
]


def _database(doc) -> F.Column:
    return json_text(doc, "$.parent.database_id")


def _pages_of(raw: DataFrame, database_id: str, columns) -> DataFrame:
    """Successful pages of one database, one row per page id, parsed once.

    Pages are deduplicated per (page id, database) and then narrowed to one
    database through a second copy of the database column. The optimizer
    pushes a filter on a grouping column below the aggregate and into the
    parse, which would parse every page twice; a filter on the aggregated
    copy stays above it. Pages whose text doesn't mention the database id at all
    are left out before they are parsed and shuffled; stored documents are told apart without the text.
    """
    mentioned = _database(F.col(STORED)) == database_id if STORED in raw.columns else F.contains("content", F.lit(database_id))
    docs = parsed(successful(raw).where(mentioned))
    doc = F.col(DOC)
    projected = docs.select(
        F.col("id").alias("page_id"),
        _database(doc).alias("__db"),
        _database(doc).alias("__db_kept"),
        *columns(doc),
    )
    per_database = one_per_key(projected, ["page_id", "__db"])
    return per_database.where(F.col("__db_kept") == database_id).drop("__db", "__db_kept")


def _task_columns(doc):
    index = PropertyIndex.of(doc)
    page = [
        json_text(doc, "created_time").cast("timestamp").alias("created_time"),
        json_text(doc, "last_edited_time").cast("timestamp").alias("last_edited_time"),
        json_text(doc, "$.created_by.id").alias("created_by"),
        json_text(doc, "$.last_edited_by.id").alias("last_edited_by"),
        json_text(doc, "url").alias("url"),
        json_text(doc, "archived").cast("boolean").alias("archived"),
        json_text(doc, "in_trash").cast("boolean").alias("in_trash"),
    ]
    props = [decode(index, pid, kind).alias(name) for name, pid, kind in TASK_PROPERTIES]
    return page + props


def _wiki_columns(doc):
    index = PropertyIndex.of(doc)
    props = [decode(index, pid, kind).alias(name) for name, pid, kind in WIKI_PROPERTIES]
    return props + [json_text(doc, "archived").cast("boolean").alias("archived")]


def tasks(raw: DataFrame) -> DataFrame:
    """Task pages flattened to one typed row per page id; archived pages stay."""
    return _pages_of(raw, TASK_DATABASE, _task_columns)


def wiki(raw: DataFrame) -> DataFrame:
    """Wiki pages with owner, area, tags and verification state and period."""
    return _pages_of(raw, WIKI_DATABASE, _wiki_columns)


def people(raw: DataFrame) -> DataFrame:
    """Distinct people referenced by task and wiki pages (all four columns compared)."""
    docs = parsed(successful(raw))
    doc = F.col(DOC)
    index = PropertyIndex.of(doc)
    db = _database(doc)
    lists = [
        F.when(db == database_id, F.coalesce(F.try_variant_get(index.get(pid), "$.people", "array<variant>"), F.array().cast("array<variant>")))
        .otherwise(F.array().cast("array<variant>"))
        for database_id, pid in PEOPLE_PROPERTIES
    ]
    persons = docs.select(F.explode(F.concat(*lists)).alias("p"))
    person = F.col("p")
    return persons.select(
        json_text(person, "id").alias("id"),
        json_text(person, "name").alias("name"),
        json_text(person, "$.person.email").alias("email"),
        json_text(person, "avatar_url").alias("avatar"),
    ).distinct()


def property_catalog(raw: DataFrame) -> DataFrame:
    """Distinct (database, property id, display name, kind) over all pages."""
    docs = parsed(raw)
    doc = F.col(DOC)
    entries = docs.select(
        _database(doc).alias("database_id"),
        F.explode(json_object(doc, "$.properties")).alias("property_name", "p"),
    )
    return entries.select(
        "database_id",
        json_text(F.col("p"), "id").alias("property_id"),
        "property_name",
        json_text(F.col("p"), "type").alias("property_type"),
    ).distinct()


def task_roots(task_table: DataFrame) -> DataFrame:
    """Root and depth of each task's parent chain (first parent relation)."""
    edges = task_table.select("page_id", F.get(F.col("parent_ids"), 0).alias("parent_id"))
    return resolve_roots(edges, "page_id", "parent_id").select(
        "page_id", "root_id", F.col("depth").cast("int").alias("depth")
    )


def _pages(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, "raw_ws_page")


def workspace_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Task table from the raw page table under ``root``."""
    return tasks(_pages(spark, root))


def workspace_wiki(spark: SparkSession, root: str) -> DataFrame:
    """Wiki table from the raw page table under ``root``."""
    return wiki(_pages(spark, root))


def workspace_people(spark: SparkSession, root: str) -> DataFrame:
    """People referenced by pages of the raw page table under ``root``."""
    return people(_pages(spark, root))


def workspace_property_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Property catalogue of the raw page table under ``root``."""
    return property_catalog(_pages(spark, root))


def task_hierarchy_roots(spark: SparkSession, root: str) -> DataFrame:
    """Task roots from the raw page table under ``root``."""
    return task_roots(workspace_tasks(spark, root))



def progress(tasks: DataFrame) -> DataFrame:
    """Progress of every task including everything below it, by the first parent of each task."""
    is_open = ~F.coalesce("done", F.lit(False))
    effort = F.col("estimate").cast("long")
    rows = tasks.select(
        "page_id",
        F.try_element_at("parent_ids", F.lit(1)).alias("parent_id"),
        F.lit(1).cast("long").alias("tasks"),
        F.when(is_open, 0).otherwise(1).cast("long").alias("done_tasks"),
        effort.alias("estimate"),
        F.when(is_open, effort).alias("open_estimate"),
        F.when(is_open, F.col("due")).alias("next_due"),
    )
    return family_totals(rows, "page_id", "parent_id", ["tasks", "done_tasks", "estimate", "open_estimate"], ["next_due"])


def task_progress(spark: SparkSession, root: str) -> DataFrame:
    """Progress of every workspace task under ``root``: tasks, finished ones, effort and the next due date."""
    return progress(workspace_tasks(spark, root))


__all__ = [
    "TASK_DATABASE", "WIKI_DATABASE", "tasks", "wiki", "people", "property_catalog", "task_roots",
]
