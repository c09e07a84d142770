"""The analysts' table: scored posts of all platforms with the facts of each post.

The table is a :class:`~suara.plans.incremental.VersionedTable` laid out by platform and month
of posting; posts without a date have a partition of their own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suara.operators.facts import FACTS, observations, post_facts, with_facts
from suara.plans.incremental import VersionedTable
from suara.schemas import SCORED_COLUMNS
from suara.session import stored

PUBLISHED_COLUMNS = ("platform", *SCORED_COLUMNS, *FACTS)
LAYOUT = ("platform", "posting_month")


SCHEMA = (
    "platform string, post_id string, text string, entity string, keyword string, search_term string, author_id string, "
    "sentiment string, score double, post_date date, likes long, shares long, url string, username string, posting_month int"
)


def published_table(spark: SparkSession, path: str, with_run: bool = False) -> VersionedTable:
    """The table at ``path``; ``with_run``: its rows also say which update brought them."""
    return VersionedTable(spark, path, partition_by=LAYOUT, schema=SCHEMA + ", first_run int" * with_run)


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("posting_month", F.date_format("post_date", "yyyyMM").cast("int"))


def publish(scored: DataFrame, posts: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the rows of ``scored`` with their posts' facts as the table's next version.

    ``scored`` has the scored columns and ``platform``; ``posts`` are the source tables by
    platform. Returns the published table read back, one row per row of ``scored``.
    """
    spark = scored.sparkSession
    facts = stored(post_facts(observations(posts)), "zstd")
    rows = with_facts(scored, facts)
    table = published_table(spark, path)
    table.write(with_month(rows))
    return table.read().select(*PUBLISHED_COLUMNS)
