"""Read the posts and periods tables with their declared schemas.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``:
``twitter_posts``, ``facebook_posts``, ``instagram_posts``, ``tiktok_posts`` and
``entity_periods``. Reading with a declared schema means a changed upstream type fails
the read instead of silently changing the output.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from suara.schemas import PERIODS, PLATFORMS, POST_ID_TYPES, posts_schema

log = logging.getLogger(__name__)

PERIODS_TABLE = "entity_periods"


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def posts_table(platform: str) -> str:
    return f"{platform}_posts"


def read_posts(spark: SparkSession, path: str, platform: str = "twitter") -> DataFrame:
    """Read one platform's posts dataset at ``path`` with its declared schema."""
    return spark.read.schema(posts_schema(POST_ID_TYPES[platform])).parquet(path)


def read_platform_posts(spark: SparkSession, tables_dir: str, platform: str) -> DataFrame:
    """Read ``<platform>_posts`` from a folder of tables."""
    return read_posts(spark, table_path(tables_dir, posts_table(platform)), platform)


def read_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``entity_periods`` from a folder of tables."""
    return spark.read.schema(PERIODS).parquet(table_path(tables_dir, PERIODS_TABLE))


@dataclass(frozen=True)
class PlatformChoice:
    """What a platform name resolves to.

    ``table_platform`` names the table that is read and the rules that apply to it;
    ``output_name`` is the name as given, which the job writes under.
    """

    output_name: str
    table_platform: str
    requires_mention: bool
    known: bool


def choose_platform(name: str, fallback: str | None = "twitter") -> PlatformChoice:
    """Resolve a platform name; matching is exact and case-sensitive.

    Only tiktok posts must mention their entity, because that platform's search
    returns many posts that do not. An unknown name falls back to ``fallback`` with a
    warning, or raises when ``fallback`` is None.
    """
    known = name in PLATFORMS
    if known:
        table = name
    elif fallback is None:
        raise ValueError(f"unknown platform {name!r}; expected one of {PLATFORMS}")
    else:
        log.warning("unknown platform %r: reading the %s table instead", name, fallback)
        table = fallback
    return PlatformChoice(name, table, table == "tiktok", known)
