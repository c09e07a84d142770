"""Tests on post text: does it mention its entity, is it blank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mentions_regex(text: Column | str, entity: Column | str) -> Column:
    """True when some substring of ``text`` matches ``entity`` read as a pattern.

    Unanchored and case-insensitive with Unicode case folding (``(?iu:...)``), so
    metacharacters in an entity name keep their meaning. Null when either side is
    null, which a filter treats as false. An invalid pattern fails the query.
    """
    pattern = F.concat(F.lit("(?iu:"), _col(entity), F.lit(")"))
    return F.regexp_like(_col(text), pattern)


def lower_case(text: Column | str) -> Column:
    """``text`` in lower case by Unicode's rules, whatever the locale of the JVM.

    Turkish and related locales lower the two capital forms of i in their own way, so these
    are replaced first.
    """
    return F.lower(F.replace(F.translate(_col(text), "I", "i"), F.lit("\u0130"), F.lit("i\u0307")))


def mentions_literal(text: Column | str, entity: Column | str) -> Column:
    """True when the lower-cased ``text`` contains the lower-cased ``entity``.

    Use this for entity names that are not meant as patterns. Accents and spaces
    count; an empty entity matches every non-null text.
    """
    return F.contains(lower_case(text), lower_case(entity))


def mentions(text: Column | str, entity: Column | str, literal: bool = False) -> Column:
    """The mention test, as a pattern (default) or as plain text."""
    return mentions_literal(text, entity) if literal else mentions_regex(text, entity)


def is_blank(text: Column | str) -> Column:
    """True for non-null text that is empty or only white space (spaces, tabs, breaks)."""
    col = _col(text)
    return col.isNotNull() & F.regexp_like(col, F.lit(r"^\s*$"))
