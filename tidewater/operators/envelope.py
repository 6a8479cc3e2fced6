"""The raw envelope: ``id string, success boolean, content string``.

Every raw table holds one envelope per fetched record. Failed fetches are
kept (``success = false``) with an error document for audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.ordering import dense_row_number

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("success", T.BooleanType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)


def successful(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose fetch succeeded. A NULL flag is neither success nor failure.

    The predicate is on a stored column, so it reaches the Parquet scan and is
    applied before any content is parsed.
    """
    return envelopes.where(F.col("success"))


def failed(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose fetch failed (``success = false``)."""
    return envelopes.where(~F.col("success"))


def envelope(id_col: Column, success: Column, content: Column) -> list[Column]:
    """The three envelope columns, named and typed."""
    return [
        id_col.cast("string").alias("id"),
        success.cast("boolean").alias("success"),
        content.cast("string").alias("content"),
    ]


def _as_text(col: Column, dtype: T.DataType) -> Column:
    """A column value as the text the raw layer stores."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        fmt = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        frac = F.date_format(col, "SSSSSS")
        return F.when(col.isNotNull(), F.concat(fmt, F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit(""))))
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")


def wrap(table: DataFrame, id_column: str | None = "id") -> DataFrame:
    """Wrap a flat table as envelopes, every value as text and NULLs as JSON nulls.

    The envelope id is the ``id_column`` value as text; without such a column
    it is the 0-based row number in the table's order. Content is one JSON
    object with a member per column.
    """
    members = [_as_text(F.col(f.name), f.dataType).alias(f.name) for f in table.schema.fields]
    content = F.to_json(F.struct(*members), {"ignoreNullFields": "false"})
    if id_column and id_column in table.columns:
        return table.select(*envelope(_as_text(F.col(id_column), table.schema[id_column].dataType), F.lit(True), content))
    numbered = table.select(F.monotonically_increasing_id().alias("__mono"), content.alias("__content"))
    numbered = dense_row_number(numbered, "__mono", "__row")
    return numbered.select(*envelope(F.col("__row"), F.lit(True), F.col("__content")))
