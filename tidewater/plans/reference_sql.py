"""DuckDB statements that state independently what some jobs return.

Each ``.sql`` file beside the job modules computes one job's result
straight from the stored tables, registered as views under their names.
They are used to check the Spark jobs; they share no code with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Job name -> statement file computing the same result.
STATEMENTS = {
    "key_constraint_check": "envelope_key_violations.sql",
    "load_errors": "failed_fetches.sql",
    "deal_key_catalog": "deal_top_level_keys.sql",
    "replication_plan": "crm_replication_plan.sql",
    "run_summary": "run_outcomes.sql",
    "sync_state": "folded_sync_state.sql",
    "invoice_lookback": "changed_orders.sql",
    "crm_deal_lookback": "changed_deals.sql",
    "sales_persons": "curated_persons.sql",
    "sales_users": "curated_staff_users.sql",
    "sales_domain_codes": "code_dictionary.sql",
    "sales_invoices": "curated_orders.sql",
    "crm_companies": "curated_companies.sql",
    "mart_companies": "company_mart.sql",
    "detail_fetch_decode": "record_envelopes.sql",
    "crm_contacts": "latest_contacts.sql",
    "workspace_property_catalog": "property_catalog.sql",
    "mart_customers": "customer_mart.sql",
    "workspace_people": "staff_people.sql",
    "enum_decode": "enum_envelopes.sql",
    "invoice_page": "order_page.sql",
    "raw_table_health": "raw_health.sql",
    "crm_deal_stages": "deal_stage_dimension.sql",
    "crm_deal_categories": "deal_category_dimension.sql",
}


def statement(job: str) -> str:
    """The DuckDB statement of ``job``."""
    return (_HERE / STATEMENTS[job]).read_text()


def statements() -> dict[str, str]:
    """Every job with a DuckDB statement, by job name."""
    return {job: statement(job) for job in STATEMENTS}
