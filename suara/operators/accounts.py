"""Accounts that spread the same texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suara.functions.text import lower_case
from suara.operators.components import connected_components
from suara.session import stored


def bare_text(text: Column | str) -> Column:
    """A text's letters and digits in lower case, without links and handles.

    Copies of a text that differ in whom they address, where they link to, in spacing,
    punctuation or emoji have the same bare text.
    """
    bare = F.regexp_replace(lower_case(text), r"https?://\S*", "")
    return F.regexp_replace(F.regexp_replace(bare, r"@\S*", ""), r"[^\p{L}\p{Nd}]", "")


def coordinated_accounts(posts: DataFrame, least_chars: int = 20) -> DataFrame:
    """Groups of accounts linked by equal bare texts, directly or through other accounts.

    One row per account of a group of two or more: ``author_id``, ``group_id`` (the smallest
    id in the group), ``accounts`` (the group's size) and ``shared_texts``, the texts that this
    account and another one posted. Texts under ``least_chars`` letters and digits are common
    greetings and say nothing; posts without text or author are passed over.

    Every account of a text is linked to the smallest one only, so a text that thousands
    posted gives thousands of links and not all their pairs.
    """
    said = posts.select(F.col("author.id").alias("author_id"), bare_text("text").alias("bare"))
    said = said.where(F.col("author_id").isNotNull() & (F.length("bare") >= least_chars))
    said = stored(said.select("author_id", F.sha2("bare", 256).alias("text")).distinct())
    spread = said.groupBy("text").agg(F.min("author_id").alias("first"), F.max("author_id").alias("last"))
    links = stored(said.join(stored(spread.where("first < last").drop("last")), "text"))
    groups = connected_components(links.select(F.col("author_id").alias("node"), F.col("first").alias("other")))
    groups = stored(groups.select(F.col("node").alias("author_id"), F.col("component").alias("group_id")))
    sizes = stored(groups.groupBy("group_id").agg(F.count("*").alias("accounts")))
    shared = links.groupBy("author_id").agg(F.count("*").alias("shared_texts"))
    return groups.join(sizes, "group_id").join(shared, "author_id").select("author_id", "group_id", "accounts", "shared_texts")
