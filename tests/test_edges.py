"""Edge cases of look-backs, audits, option lists and replication plans on built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidewater.operators.envelope import ENVELOPE_SCHEMA

AS_OF = dt.date(2025, 6, 24)


def envelopes(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def control_rows(spark):
    return spark.createDataFrame(
        [
            (1, "crm", "crm.deal", "crm_deal", "table", True, 2),
            (2, "crm", "crm.lead", "crm.lead", "list", False, 0),
            (3, "crm", "crm.odd", "odd", "graphql", False, None),
            (4, "sales", "invoice", "invoice", "table", True, 3),
        ],
        "id long, origin string, source_name string, target_name string, extraction_strategy string, active boolean, days_interval int",
    )


def test_declared_table_matches_hand_written_spec(spark, sf001):
    from tidewater.plans import sales
    from tidewater.session import read_table

    ddl = ("id bigint, type int, status int, language string, id_user_creation bigint, time_creation timestamp_ntz, "
           "freight_configuration string, churn_reason array<int>, tags array<string>, "
           "b2b_show_only_active_collections boolean")
    raw = read_table(spark, sf001, "raw_sales_customer")
    declared = sales.curate_declared(raw, ddl, json_columns=("freight_configuration",))
    built = sales.customers(raw).select(*declared.columns)
    assert sorted(map(tuple, declared.collect()), key=repr) == sorted(map(tuple, built.collect()), key=repr)


def test_wrap_without_id_numbers_rows_densely(spark):
    from tidewater.operators.envelope import wrap

    flat = spark.createDataFrame([("a", 1), ("b", None), ("c", 3)], "name string, n int").repartition(2)
    got = sorted((r["id"], json.loads(r["content"])["n"]) for r in wrap(flat).collect())
    assert [i for i, _ in got] == ["0", "1", "2"]
    assert sorted(n for _, n in got if n is not None) == ["1", "3"]
    assert any(n is None for _, n in got)


def test_dynamic_flatten_names_and_ids(spark):
    from tidewater.operators.flatten import dynamic_flatten

    raw = envelopes(spark, [
        ("0", True, json.dumps({"ID": "TITLE", "Is Read-Only": True, "type": "string"})),
        ("1", True, json.dumps({"type": "integer", "Is Read-Only": False})),
    ])
    out = dynamic_flatten(raw)
    assert out.columns == ["id", "is_read_only", "type"]
    assert sorted(tuple(r) for r in out.collect()) == [("1", "false", "integer"), ("TITLE", "true", "string")]
    clash = envelopes(spark, [("0", True, json.dumps({"a b": 1, "a-b": 2}))])
    with pytest.raises(ValueError):
        dynamic_flatten(clash)


def test_raw_table_lifecycle(spark, scratch):
    from tidewater.plans.lifecycle import prepare_raw_tables

    config = spark.createDataFrame(
        [(1, "crm", "crm.deal", True), (2, "crm", "crm.old", False)], "id long, origin string, target_name string, active boolean"
    )
    first = {r["table_name"]: tuple(r)[2:] for r in prepare_raw_tables(spark, config, scratch, "lc_").collect()}
    assert first == {"crm_raw_crm_deal": (True, True, False), "crm_raw_crm_old": (False, False, False)}
    spark.sql("INSERT INTO lc_crm.crm_raw_crm_deal VALUES ('1', true, '{}')")
    assert spark.table("lc_crm.crm_raw_crm_deal").count() == 1
    again = {r["table_name"]: tuple(r)[2:] for r in prepare_raw_tables(spark, config, scratch, "lc_").collect()}
    assert again["crm_raw_crm_deal"] == (False, True, False)
    assert spark.table("lc_crm.crm_raw_crm_deal").count() == 0


def test_command_line_runner(spark, sf0001, scratch):
    from tidewater.__main__ import run

    out = run(["plans.sales.sales_domain_codes", sf0001, f"{scratch}/codes"], spark=spark)
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf0001}/raw_sales_domain.parquet").count()
