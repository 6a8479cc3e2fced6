"""Publishing all curated tables and marts in the catalog, where other sessions and reports find them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import crm, crm_replies, marts, sales, workspace
from tidewater.session import configure
from tidewater.sinks.catalog import ensure_namespace, publish

NAMESPACE = "analytics"

Job = Callable[[SparkSession, str], DataFrame]

# Published name: the job that builds the table.
PUBLISHED: dict[str, Job] = {
    job.__name__: job
    for job in (
        sales.sales_invoices, sales.sales_customers, sales.sales_persons, sales.sales_users, sales.sales_domain_codes,
        crm.crm_deals, crm.crm_companies, crm.crm_users, crm.crm_custom_fields, crm.custom_field_options,
        crm_replies.crm_contacts, crm_replies.crm_leads, crm_replies.crm_activities, crm_replies.crm_products,
        crm_replies.crm_deal_stages, crm_replies.crm_deal_categories,
        workspace.workspace_tasks, workspace.workspace_wiki, workspace.workspace_people,
        marts.mart_customers, marts.mart_companies, marts.mart_deals,
    )
}


def publish_all(
    spark: SparkSession, root: str, namespace: str = NAMESPACE, jobs: Mapping[str, Job] = PUBLISHED, parallelism: int = 4
) -> dict[str, int]:
    """Build and publish every table of ``jobs``; return their row counts by name.

    Each table replaces its earlier version as a whole once it is complete. If a build fails,
    its table stays as it was, the others are still published, and the first error is raised in the end.
    """
    configure(spark)
    ensure_namespace(spark, namespace)
    with ThreadPoolExecutor(parallelism) as pool:
        running = {name: pool.submit(lambda n=name, j=job: publish(j(spark, root), namespace, n)) for name, job in jobs.items()}
    return {name: done.result() for name, done in running.items()}


def published_columns(spark: SparkSession, namespace: str, counts: Mapping[str, int]) -> DataFrame:
    """The columns of published tables as a new session finds them by name, with each table's row count."""
    reader = spark.newSession()
    rows = [
        (name, column.name, position, column.dataType.simpleString(), count)
        for name, count in counts.items()
        for position, column in enumerate(reader.table(f"{namespace}.{name}").schema, 1)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, column_type string, row_count long")


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish all curated tables and marts built from the tables under ``root``; one row per table and column."""
    return published_columns(spark, NAMESPACE, publish_all(spark, root))
