"""Facts about posts from all of their scrapes: date, link, author name, latest engagement."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suara.functions.dates import utc_date

POST = ("platform", "post_id")
FACTS = ("post_date", "likes", "shares", "url", "username")


def observations(posts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source row of all platforms: what its scrape says about the post.

    Rows with null text count too, since they tell engagement and date all the same.
    """
    out = None
    for platform, rows in posts.items():
        part = rows.select(
            F.lit(platform).alias("platform"),
            F.col("post_id").cast("string").alias("post_id"),
            "scraped_at",
            utc_date("post_timestamp").alias("post_date"),
            F.col("like_count").alias("likes"),
            F.col("share_count").alias("shares"),
            "url",
            F.col("author.username").alias("username"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _latest_first(*then: Column) -> Column:
    """A sort key that is least for the latest scrape, rows without a time last."""
    age = F.expr("timestamp_ntz'1970-01-01 00:00:00' - scraped_at")
    return F.struct(F.col("scraped_at").isNull(), age, *then)


def post_facts(seen: DataFrame, *more: Column) -> DataFrame:
    """One row per platform and post id with its facts.

    ``post_date`` is the earliest one seen. The other facts come only from the rows of the
    latest ``scraped_at``: the greatest likes and shares, the smallest url and user name in
    code point order, nulls passed over. The result has the columns of ``seen``, so facts can
    be brought up to date by putting them together with later rows and calling this again.
    ``more`` are further aggregates to add.
    """

    def greatest(name: str) -> Column:
        return F.max(F.struct("scraped_at", name))[name].alias(name)

    def smallest(name: str) -> Column:
        value = F.col(name)
        return F.min(_latest_first(value.isNull(), value.alias("value")))["value"].alias(name)

    return seen.groupBy(*POST).agg(
        F.max("scraped_at").alias("scraped_at"),
        F.min("post_date").alias("post_date"),
        greatest("likes"),
        greatest("shares"),
        smallest("url"),
        smallest("username"),
        *more,
    )


def with_facts(scored: DataFrame, facts: DataFrame) -> DataFrame:
    """``scored`` with each row's facts; rows of posts without any keep nulls.

    ``facts`` should be read from a table or checkpoint: Spark then splits the rows of a post
    that has very many, which it cannot do if the other side is aggregated in the same stage.
    """
    return scored.join(facts.select(*POST, *FACTS), list(POST), "left").select(*scored.columns, *FACTS)
