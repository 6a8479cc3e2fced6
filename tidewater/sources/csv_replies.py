"""Rows of CSV replies of the sales database, read straight from the reply text.

A reply is ``;``-separated text with a header line. Quoted fields may hold
separators, doubled quotes and line breaks. All reading is done by column
expressions, one reply a row, so replies spread over tasks as they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED = '"(?:[^"]++|"")*+"'
_LINE = rf'(?:[^"\n]++|{_QUOTED})++'
_FIELD = rf";({_QUOTED}|[^;]*+)"


def restored(text: Column) -> Column:
    """UTF-8 text that was read as Latin-1, read as UTF-8; carriage returns are removed."""
    return F.decode(F.encode(F.replace(text, F.lit("\r"), F.lit("")), "ISO-8859-1"), "UTF-8")


def lines(text: Column) -> Column:
    """Lines of CSV text, the header first; a line break inside quotes ends no line."""
    return F.regexp_extract_all(text, F.lit(_LINE), F.lit(0))


def row_count(text: Column) -> Column:
    """Data rows of a CSV reply, the header line excluded."""
    return F.greatest(F.size(lines(text)) - 1, F.lit(0))


def fields(line: Column) -> Column:
    """Fields of one CSV line as text; an empty field is NULL."""

    def value(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        bare = F.when(F.startswith(field, F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
        return F.nullif(bare, F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD), F.lit(1)), value)


def csv_records(replies: DataFrame, body: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """One row per data row of the replies: ``record``, a map from header name to text, and the columns to ``keep``.

    A line with more or fewer fields than its header fails the job.
    """
    split = replies.select(*keep, lines(restored(F.col(body))).alias("lines"))
    rows = split.select(*keep, fields(F.col("lines")[0]).alias("names"), F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"))
    rows = rows.select(*keep, "names", "line", fields(F.col("line")).alias("values"))
    whole = F.size("names") == F.size("values")
    failed = F.raise_error(F.concat(F.lit("a line does not fit its header: "), F.col("line"))).cast("map<string,string>")
    return rows.select(*keep, F.when(whole, F.map_from_arrays("names", "values")).otherwise(failed).alias("record"))
