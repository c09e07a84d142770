"""Readers: platform posts tables, reporting periods, SQL over named tables, JSON Lines."""

from suara.sources.tables import (
    PlatformChoice,
    choose_platform,
    read_periods,
    read_platform_posts,
    read_posts,
    table_path,
)
from suara.sources.sql import read_query

__all__ = [
    "PlatformChoice",
    "choose_platform",
    "read_periods",
    "read_platform_posts",
    "read_posts",
    "read_query",
    "table_path",
]
