"""Replication runs: attempts, failures that keep the previous raw table, curated builds."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from tidewater.operators.envelope import ENVELOPE_SCHEMA
from tidewater.plans import runs, workspace
from tidewater.sinks.tables import read_bucketed, read_current

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])


def planned(spark):
    return spark.createDataFrame(
        [(1, "crm.good", "list", "crm_raw_good", None, False), (2, "crm.bad", "list", "crm_raw_bad", None, False),
         (3, "crm.idle", "list", "crm_raw_idle", None, False)],
        "id long, source_name string, extraction_strategy string, raw_table string, cutoff timestamp, inclusive boolean",
    )


def envelopes(spark, n, prefix):
    return spark.createDataFrame([(f"{prefix}{i}", True, json.dumps({"ID": f"{prefix}{i}"})) for i in range(n)], ENVELOPE_SCHEMA)


def test_runs_publish_whole_models(spark, data_root, scratch):
    """Published tables hold the rows of the raw tables, counted apart from the library."""
    root = f"{data_root}/sf0.001"
    runs.publish_landed_crm(spark, root, scratch)
    for target, (table, _, incremental) in runs.LANDED_CRM_MODELS.items():
        raw = spark.read.parquet(f"{root}/{table}.parquet").where("success and id is not null")
        path = f"{scratch}/{target}"
        ids = read_bucketed(spark, path, SCHEMA) if incremental else read_current(spark, path)
        assert sorted(r["id"] for r in ids.collect()) == sorted({int(r["id"]) for r in raw.select("id").collect()})
    runs.run_workspace(spark, root, scratch)
    people = read_current(spark, f"{scratch}/workspace_people")
    assert {tuple(r) for r in people.collect()} == {tuple(r) for r in workspace.workspace_people(spark, root).collect()}
