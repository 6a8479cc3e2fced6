"""Declarative field specs and the typed projection built from them.

A model is a list of :class:`Field` entries. :func:`project` parses each
envelope's content once and turns every field into one native column
expression, so a wide model is a single ``Project`` over a single parse.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.casts import to_type
from tidewater.functions.json import json_text, parse

Cleaner = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """One output column of a typed projection.

    name:  output column name.
    key:   JSON key (case-sensitive) or a tuple path; defaults to ``name``.
    kind:  Spark SQL type, or ``text_array`` / ``int_array`` / ``json``
           (see :func:`tidewater.functions.casts.to_type`).
    clean: cleaners applied in order to the extracted text before the cast.
    expr:  a custom expression of the parsed document, replacing key/kind.
    """

    name: str
    kind: str = "string"
    key: str | tuple | None = None
    clean: tuple[Cleaner, ...] = field(default_factory=tuple)
    expr: Callable[[Column], Column] | None = None

    def column(self, doc: Column) -> Column:
        if self.expr is not None:
            return self.expr(doc).alias(self.name)
        text = json_text(doc, self.key if self.key is not None else self.name)
        for cleaner in self.clean:
            text = cleaner(text)
        return to_type(text, self.kind).alias(self.name)


def fields_of(names: str, kind: str = "string", clean: Sequence[Cleaner] = ()) -> list[Field]:
    """Same-name fields of one kind from a space-separated list of keys."""
    return [Field(n, kind, clean=tuple(clean)) for n in names.split()]


def upper_key_fields(names: str, kind: str = "string", clean: Sequence[Cleaner] = ()) -> list[Field]:
    """Fields named by lower-casing upper-case source keys, e.g. ``DATE_CREATE``."""
    return [Field(n.lower(), kind, key=n, clean=tuple(clean)) for n in names.split()]


DOC = "__doc"

# Column in which a landed raw table keeps each content parsed (see :func:`tidewater.sinks.tables.land_envelopes`).
STORED = "document"


def parsed(envelopes: DataFrame, keep: Sequence[str] = ("id", "success")) -> DataFrame:
    """Envelopes with their content as the variant column ``__doc``: the stored document, or the text parsed once."""
    doc = F.col(STORED) if STORED in envelopes.columns else parse(F.col("content"))
    return envelopes.select(*keep, doc.alias(DOC))


def project(docs: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """Typed projection of parsed documents (see :func:`parsed`)."""
    doc = F.col(DOC)
    return docs.select(*keep, *[f.column(doc) for f in fields])


def typed_projection(envelopes: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """Parse envelope contents once and project them to typed columns."""
    return project(parsed(envelopes, keep=tuple(keep)), fields, keep=keep)


def fields_from_ddl(ddl: str, json_columns: Sequence[str] = (), key_case=None) -> list[Field]:
    """Same-name field specs from a Spark DDL schema such as ``"id bigint, tags array<string>"``.

    Integer, decimal, boolean, date and timestamp columns are strict casts of
    the text; ``array<int>`` and ``array<string>`` read database array text;
    columns named in ``json_columns`` hold JSON documents given as text.
    ``key_case`` maps a column name to its source key (for example
    ``str.upper``); by default the key is the column name.
    """
    schema = T.DataType.fromDDL(ddl)
    out = []
    for f in schema.fields:
        key = key_case(f.name) if key_case else f.name
        if f.name in json_columns:
            kind = "json"
        elif isinstance(f.dataType, T.ArrayType):
            element = f.dataType.elementType
            if isinstance(element, T.StringType):
                kind = "text_array"
            elif isinstance(element, (T.IntegerType, T.LongType, T.ShortType)):
                kind = "int_array"
            else:
                raise ValueError(f"unsupported array column {f.name}: {f.dataType.simpleString()}")
        else:
            kind = f.dataType.simpleString()
        out.append(Field(f.name, kind, key=key))
    return out
