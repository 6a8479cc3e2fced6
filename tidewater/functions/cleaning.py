"""Text cleaners for placeholder values sent by the source systems.

Each cleaner maps a text column to a text column and is applied before the
typed cast of a field spec.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if(*placeholders: str):
    """Cleaner: whole-value placeholders (for example ``''`` or ``'[]'``) become NULL."""

    def clean(text: Column) -> Column:
        return F.when(~text.isin(*placeholders), text)

    return clean


# The placeholder sets used by the CRM field specs.
EMPTY = null_if("")
EMPTY_OR_LIST = null_if("", "[]")
EMPTY_OR_FALSE = null_if("", "false")
EMPTY_LIST_OR_FALSE = null_if("", "[]", "false")


def scrub(*tokens: str):
    """Cleaner: remove every occurrence of each token, then map ``''`` to NULL.

    Tokens are removed inside longer text too: scrubbing ``false`` turns
    ``'Acme falsetto'`` into ``'Acme to'``.
    """

    def clean(text: Column) -> Column:
        out = text
        for token in tokens:
            out = F.replace(out, F.lit(token), F.lit(""))
        return F.nullif(out, F.lit(""))

    return clean


def bracket_trim(text: Column) -> Column:
    """Strip ``[`` and ``]`` from both ends, as in ``[2024-10-31T11:37:50-03:00]``."""
    return F.btrim(text, F.lit("[]"))


def stage_suffix(text: Column) -> Column:
    """Text after the first ``:`` unless that is empty, else the whole value.

    ``C1:WON`` and ``WON`` give ``WON``; ``C1:`` stays ``C1:``; ``a:b:c`` gives ``b``.
    """
    return F.coalesce(F.nullif(F.split_part(text, F.lit(":"), F.lit(2)), F.lit("")), text)


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def prefixed_url(base: str, path: Column) -> Column:
    """``base`` followed by ``path``; NULL without a path."""
    return F.concat(F.lit(base), path)
