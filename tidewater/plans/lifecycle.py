"""Raw table lifecycle driven by the control table.

For every control row the origin's namespace and the source's raw envelope
table are created when absent; the raw table is truncated before a load;
tables of inactive sources are dropped on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.session import configure, read_table, work_dir
from tidewater.sinks import catalog

ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("namespace", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("created", T.BooleanType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("dropped", T.BooleanType()),
    ]
)


def prepare_raw_tables(
    spark: SparkSession,
    config: DataFrame,
    location: str,
    namespace_prefix: str = "",
    drop_inactive: bool = True,
) -> DataFrame:
    """Create, truncate or drop the raw table of every control row; report each action.

    Namespaces are ``<prefix><origin>`` with their data under ``location``.
    Only the control rows (one per source) are read on the driver.
    """
    actions = []
    for row in config.select("origin", "target_name", "active").orderBy("id").collect():
        namespace = f"{namespace_prefix}{row['origin']}"
        table = catalog.raw_table_name(row["origin"], row["target_name"])
        catalog.ensure_namespace(spark, namespace, f"{location}/{namespace}")
        if row["active"]:
            created = catalog.ensure_raw_table(spark, namespace, table)
            catalog.truncate_raw_table(spark, namespace, table)
            actions.append((namespace, table, created, True, False))
        elif drop_inactive:
            actions.append((namespace, table, False, False, catalog.drop_raw_table(spark, namespace, table)))
    return spark.createDataFrame(actions, ACTIONS_SCHEMA)


def table_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Prepare the raw tables named by the control table under ``root``."""
    configure(spark)
    folder = work_dir(spark, "raw_tables")
    prefix = "tw_" + folder.rsplit("-", 1)[-1][:8] + "_"
    return prepare_raw_tables(spark, read_table(spark, root, "sync_config"), folder, prefix)
