"""Column expressions: UTC dates, entity mention tests, prompt rendering."""

from suara.functions.dates import utc_date
from suara.functions.prompts import (
    ENTITY_TEMPLATE,
    EXTRACTION_TEMPLATE,
    GENERAL_TEMPLATE,
    Template,
    render,
)
from suara.functions.text import is_blank, mentions, mentions_literal, mentions_regex

__all__ = [
    "ENTITY_TEMPLATE",
    "EXTRACTION_TEMPLATE",
    "GENERAL_TEMPLATE",
    "Template",
    "is_blank",
    "mentions",
    "mentions_literal",
    "mentions_regex",
    "render",
    "utc_date",
]
