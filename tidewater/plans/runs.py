"""Job entry points: whole runs and incremental extracts over a table folder.

Each ``*(spark, root)`` function reads the tables stored as
``<root>/<name>.parquet`` and returns a DataFrame. Jobs that publish tables
write them under a fresh folder inside the session's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.envelope import wrap
from tidewater.operators.ordering import ordered_page
from tidewater.plans import crm, crm_replies, marts, replication, sales, workspace
from tidewater.plans.replication import DEFAULT_AS_OF, ExtractFailed
from tidewater.session import configure, read_table, work_dir
from tidewater.sinks.tables import clustered_write, replace_table

AS_OF_DATE = DEFAULT_AS_OF.date()

# Page read by the offset-paged extract job: (offset, page size).
INVOICE_PAGE = (5000, 5000)

# Layout of the curated order table for selective reads by tenant and time.
INVOICE_CLUSTER_COLUMNS = ["id_customer", "time_modification"]


def replication_plan(spark: SparkSession, root: str) -> DataFrame:
    """Plan of a CRM run (all active sources) from the control table under ``root``."""
    configure(spark)
    return replication.plan(read_table(spark, root, "sync_config"), "crm", DEFAULT_AS_OF)


def invoice_lookback(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Order envelopes changed on or after the configured look-back date."""
    configure(spark)
    days = replication.source_days(read_table(spark, root, "sync_config"), "sales", "invoice")
    return replication.sales_lookback(read_table(spark, root, "raw_sales_invoice"), days, as_of)


def crm_deal_lookback(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Successful deal envelopes modified strictly after the configured cutoff."""
    configure(spark)
    days = replication.source_days(read_table(spark, root, "sync_config"), "crm", "crm.deal")
    return replication.crm_lookback(read_table(spark, root, "raw_crm_deal"), days, as_of)


def sync_state(spark: SparkSession, root: str) -> DataFrame:
    """Control-table sync times folded with the landed replies under ``root``."""
    configure(spark)
    return replication.sync_state(read_table(spark, root, "sync_config"), read_table(spark, root, "api_responses"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-run report of the landed replies under ``root``."""
    configure(spark)
    return replication.run_summary(read_table(spark, root, "api_responses"))


def invoice_page(spark: SparkSession, root: str) -> DataFrame:
    """Second page of 5000 curated orders ordered by id."""
    offset, size = INVOICE_PAGE
    orders = sales.sales_invoices(spark, root).select("id", "id_customer", "total_value", "time_modification")
    return ordered_page(orders, "id", offset, size)


def clustered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Curated orders written clustered by tenant and change time, read back."""
    orders = sales.sales_invoices(spark, root).select("id", "id_customer", "time_modification", "total_value")
    return clustered_write(orders, work_dir(spark, "clustered_orders"), INVOICE_CLUSTER_COLUMNS)


def _crm_builders() -> dict:
    """Curated CRM models rebuilt after a source's raw table is loaded, by source name.

    Record sources are upserted by id; enumerations are rebuilt in full.
    """
    def curated(fields, target, key="id"):
        def build(raw: DataFrame, warehouse: str) -> int:
            df = crm.curate(raw, fields)
            return replication.publish_curated(df, f"{warehouse}/{target}", [key], incremental=True)
        return build

    def enum(fields, target):
        def build(raw: DataFrame, warehouse: str) -> None:
            replace_table(crm_replies.enum_table(raw, fields), f"{warehouse}/{target}")
        return build

    return {
        "crm.deal": curated(crm.DEAL_FIELDS, "crm_deal"),
        "crm.company": curated(crm.COMPANY_FIELDS, "crm_company"),
        "user": curated(crm.USER_FIELDS, "crm_user"),
        "crm.contact": curated(crm_replies.CONTACT_FIELDS, "crm_contact"),
        "crm.lead": curated(crm_replies.LEAD_FIELDS, "crm_lead"),
        "crm.activity": curated(crm_replies.ACTIVITY_FIELDS, "crm_activity"),
        "crm.product": curated(crm_replies.PRODUCT_FIELDS, "crm_product"),
        "crm.dealcategory": enum(crm_replies.CATEGORY_FIELDS, "crm_dealcategory"),
        "crm.dealcategory.stage": enum(crm_replies.STAGE_FIELDS, "crm_dealcategory_stage"),
    }


def run_crm(spark: SparkSession, root: str, warehouse: str, as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """One CRM replication over the landed replies under ``root``.

    A source's extract is its replies of the latest run holding it; a
    source without replies is not attempted, and a rejected extract is
    recorded as a failure. Returns ``(planned sources, run log)``.
    """
    configure(spark)
    planned = replication.plan(read_table(spark, root, "sync_config"), "crm", as_of)
    extracts = replication.latest_extracts(read_table(spark, root, "api_responses"))
    # One small aggregate gives every source's outcome (one row per source),
    # instead of one round trip per planned source.
    strategies = extracts.groupBy("source").agg(F.first("strategy").alias("strategy"))
    outcomes = {
        r["source"]: (r["ok"], r["strategy"])
        for r in replication.extract_outcomes(extracts)
        .groupBy("source").agg(F.bool_and("ok").alias("ok"))
        .join(strategies, "source")
        .collect()
    }

    def extract_of(source: dict):
        name = source["source_name"]
        if name not in outcomes:
            return None

        def extract() -> DataFrame:
            ok, strategy = outcomes[name]
            if not ok:
                raise ExtractFailed(f"extract of {name} rejected")
            return replication.decode_extract(extracts.where(F.col("source") == name), strategy)

        return extract

    log = replication.replicate(spark, planned, extract_of, warehouse, _crm_builders())
    return planned, log


def crm_replication_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole CRM run over landed replies; one outcome row per planned source."""
    planned, log = run_crm(spark, root, work_dir(spark, "crm_run"))
    return replication.run_report(planned, log)


# Curated models of the CRM tables that land whole instead of as replies:
# target name -> (raw table, build function, incremental?).
LANDED_CRM_MODELS = {
    "crm_deal": ("raw_crm_deal", crm.deals, True),
    "crm_company": ("raw_crm_company", crm.companies, True),
    "crm_user": ("raw_crm_user", crm.users, True),
    "crm_custom_field": ("raw_crm_userfield", crm.custom_fields, False),
}


def publish_landed_crm(spark: SparkSession, root: str, warehouse: str) -> None:
    """Publish deals, companies, users and custom fields from their raw tables under ``root``."""
    for target, (table, build, incremental) in LANDED_CRM_MODELS.items():
        replication.publish_curated(build(read_table(spark, root, table)), f"{warehouse}/{target}", ["id"], incremental)


def replicate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the CRM, sales and workspace replications side by side, publish the CRM
    models of raw tables landed whole, and return the control rows with their sync
    times folded from the runs' logs."""
    configure(spark)
    warehouse = work_dir(spark, "replication")

    def crm_run() -> DataFrame:
        _, log = run_crm(spark, root, f"{warehouse}/crm")
        publish_landed_crm(spark, root, f"{warehouse}/crm")
        return log

    with ThreadPoolExecutor() as pool:
        runs = [
            pool.submit(crm_run),
            pool.submit(run_sales, spark, root, f"{warehouse}/sales"),
            pool.submit(run_workspace, spark, root, f"{warehouse}/workspace"),
        ]
    log = reduce(DataFrame.unionByName, [run.result() for run in runs])
    return replication.log_sync_state(read_table(spark, root, "sync_config"), log)


# Curated sales models: target name -> (build function, incremental?).
SALES_MODELS = {
    "customer": (sales.customers, True),
    "invoice": (sales.invoices, True),
    "person": (sales.persons, True),
    "user": (sales.users, False),
    "domain": (sales.domain_codes, False),
}


def run_sales(spark: SparkSession, root: str, warehouse: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One sales replication: each configured table's changed rows land as its
    raw table, then its curated table is upserted (or rebuilt). Returns the run log."""
    configure(spark)
    planned = replication.plan(read_table(spark, root, "sync_config"), "sales", as_of)
    config = read_table(spark, root, "sync_config")
    # One read of the control rows of the origin (one row per source).
    control = {
        r["id"]: (r["target_name"], r["days_interval"])
        for r in config.where(F.col("origin") == "sales").select("id", "target_name", "days_interval").collect()
    }

    def extract_of(source: dict):
        target, days = control[source["id"]]
        if target not in SALES_MODELS:
            return None

        def extract() -> DataFrame:
            raw = read_table(spark, root, f"raw_sales_{target.replace('.', '_')}")
            return replication.sales_lookback(raw, days, as_of.date())

        return extract

    def builder(target: str):
        build, incremental = SALES_MODELS[target]

        def run(raw: DataFrame, wh: str) -> int:
            keys = ["id"] if target != "domain" else None
            return replication.publish_curated(build(raw), f"{wh}/sales_{target}", keys, incremental)

        return run

    builders = {name: builder(name) for name in SALES_MODELS}
    return replication.replicate(spark, planned, extract_of, warehouse, builders)


def sales_replication_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole sales run over the raw sales tables under ``root``; returns the run log."""
    return run_sales(spark, root, work_dir(spark, "sales_run"))


# Curated workspace models per configured database: source name -> (build, target).
WORKSPACE_MODELS = {
    "task_database": (workspace.tasks, "workspace_tasks"),
    "wiki_database": (workspace.wiki, "workspace_wiki"),
}


def run_workspace(spark: SparkSession, root: str, warehouse: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One workspace replication: pages of each configured database edited
    since its cutoff land as its raw table; task and wiki tables are upserted
    by page id, then people and the property catalogue are rebuilt from all
    pages, changed or not. Returns the run log."""
    configure(spark)
    config = read_table(spark, root, "sync_config")
    planned = replication.plan(config, "workspace", as_of)
    pages = read_table(spark, root, "raw_ws_page")
    databases = {r["id"]: r["source_identifier"] for r in config.where(F.col("origin") == "workspace").collect()}

    def extract_of(source: dict):
        database_id = databases.get(source["id"])

        def extract() -> DataFrame:
            in_db = F.get_json_object("content", "$.parent.database_id") == database_id
            edited = F.get_json_object("content", "$.last_edited_time").cast("timestamp")
            keep = replication.changed_since(edited, F.lit(source["cutoff"]) if source["cutoff"] else None, True)
            return pages.where(in_db & keep)

        return extract

    def builder(build, target):
        def run(raw: DataFrame, wh: str) -> int:
            return replication.publish_curated(build(raw), f"{wh}/{target}", ["page_id"], incremental=True)
        return run

    builders = {name: builder(b, t) for name, (b, t) in WORKSPACE_MODELS.items()}
    log = replication.replicate(spark, planned, extract_of, warehouse, builders)
    replace_table(workspace.people(pages), f"{warehouse}/workspace_people")
    replace_table(workspace.property_catalog(pages), f"{warehouse}/workspace_properties")
    return log


def workspace_replication_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole workspace run over the raw page table under ``root``; returns the run log."""
    return run_workspace(spark, root, work_dir(spark, "workspace_run"))


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the three reporting marts; returns each mart's name and row count."""
    warehouse = work_dir(spark, "marts")
    built = []
    for name, job in [
        ("mart_customers", marts.mart_customers),
        ("mart_companies", marts.mart_companies),
        ("mart_deals", marts.mart_deals),
    ]:
        table = replace_table(job(spark, root), f"{warehouse}/{name}")
        built.append(table.groupBy().count().select(F.lit(name).alias("mart"), F.col("count").alias("rows")))
    return reduce(lambda a, b: a.unionByName(b), built)



def envelope_wrap(spark: SparkSession, root: str) -> DataFrame:
    """The control table under ``root`` wrapped as raw envelopes (values as text)."""
    configure(spark)
    return wrap(read_table(spark, root, "sync_config"))
