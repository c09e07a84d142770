"""Bringing the analysts' table up to date with each delivery of new scrapes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suara.functions.prompts import EXTRACTION_TEMPLATE, GENERAL_TEMPLATE
from suara.inference.client import ModelClient
from suara.inference.policy import InferencePolicy
from suara.inference.sentiment import score_sentiment
from suara.operators.facts import FACTS, POST, observations, post_facts
from suara.operators.joins import null_safe_on
from suara.operators.posts import candidate_rows, distinct_candidates, with_platform_id
from suara.plans.publish import PUBLISHED_COLUMNS, published_table, with_month
from suara.plans.steps import Steps
from suara.schemas import CANDIDATE_COLUMNS
from suara.session import stored
from suara.sources.tables import choose_platform

KEY = ("platform", *CANDIDATE_COLUMNS)

#: Posts with more scrapes than this in one delivery are dealt out to several tasks.
CROWDED = 1000
#: Parts that a scoring task takes one after another, so that it need not hold all of its rows at once.
PARTS_PER_TASK = 16
#: So many posts with new facts are sent to every executor, and the rows of earlier runs stay where they are.
FEW_POSTS = 200_000
#: Each so many runs all rows are laid out anew, as every run adds small files to the months it touches.
TIDY_EVERY = 10


def _digest() -> Column:
    """32 bytes that tell candidates apart, nulls included, so that known ones need no text shuffled."""
    return F.unhex(F.sha2(F.to_json(F.struct(*KEY), {"ignoreNullFields": "false"}), 256))


def candidates_with_facts(
    posts: Mapping[str, DataFrame],
    periods: DataFrame,
    facts: DataFrame,
    scrapes: DataFrame,
    known: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """The distinct candidates of ``posts`` with their posts' ``facts``, dealt out to ``tasks`` tasks.

    The texts are shuffled once, by post: repeats, facts and scoring all use that partitioning.
    ``scrapes`` has the number of source rows of each post; a post with very many is split into
    shares, each with a copy of its facts. Candidates whose digest is in ``known`` are left out.
    """
    parts = [
        with_platform_id(candidate_rows(rows, choose_platform(platform).requires_mention), platform)
        for platform, rows in posts.items()
    ]
    rows = reduce(DataFrame.unionByName, parts)
    if known is not None:
        rows = rows.withColumn("_digest", _digest()).join(known, "_digest", "left_anti").drop("_digest")

    crowded = scrapes.where(F.col("scrapes") > CROWDED)
    crowded = F.broadcast(crowded.select(*POST, F.ceil(F.col("scrapes") / CROWDED).cast("int").alias("_shares")))
    shares = F.coalesce("_shares", F.lit(1))

    def share(number: Column) -> Column:
        # The platform is no key of its own: Spark drops a constant one, and then shuffles again.
        return F.concat("platform", F.lit(":"), number.cast("string"))

    rows = rows.join(crowded, list(POST), "left").withColumn("_share", share(F.pmod(F.hash(*KEY), shares)))
    facts = facts.select(*POST, *FACTS).join(crowded, list(POST), "left")
    facts = facts.withColumn("_n", F.explode(F.sequence(F.lit(0), shares - 1))).select("post_id", share(F.col("_n")).alias("_share"), *FACTS)

    by, number = ["post_id", "_share"], [PARTS_PER_TASK * tasks] if tasks else []
    distinct = distinct_candidates(rows.repartition(*number, *by), periods, also=("platform", "_share"))
    dealt = distinct.join(facts.repartition(*number, *by), by, "left").select(*KEY, *FACTS)
    return dealt.coalesce(tasks) if tasks else dealt


def update_published(
    posts: Mapping[str, DataFrame],
    periods: DataFrame,
    path: str,
    run: int,
    client_factory: Callable[[], ModelClient],
    policy: InferencePolicy | None = None,
    template: str = GENERAL_TEMPLATE,
    extraction_template: str = EXTRACTION_TEMPLATE,
) -> DataFrame:
    """Take in the source rows of one delivery, ``posts`` by platform, as update number ``run``.

    Only candidates that no earlier run has are scored; they are added with this run as their
    ``first_run``. All rows of every post in the delivery get its facts anew, from this
    delivery and all earlier ones; rows without text count for these too. Returns the
    whole table, which readers see either as it was or as it is now.

    Runs are numbered from 1, and an update must end before the next one begins. A run that
    was stopped can be repeated and does not send what it had scored again; one that had
    ended changes nothing. Each run keeps its own posts' facts, so none rewrites those of all
    posts. Only new texts are shuffled, unless very many posts of earlier runs come again.
    """
    spark = periods.sparkSession
    steps, table = Steps(spark, f"{path}/runs"), published_table(spark, f"{path}/table", with_run=True)
    columns = [*PUBLISHED_COLUMNS, "first_run"]
    if steps.ended(f"published-{run}"):
        return table.read().select(*columns)
    if run > 1 and not steps.ended(f"published-{run - 1}"):
        raise RuntimeError(f"update {run - 1} has not ended; repeat it first")

    seen = steps.once(f"facts-{run}", lambda: post_facts(observations(posts), F.count("*").alias("scrapes")))
    facts = seen.drop("scrapes")
    if run > 1:
        # A stopped run may have left its version of the table, with its own rows in it.
        current = table.read().where(F.col("first_run") < run).select(*columns)
        earlier = reduce(DataFrame.unionByName, [steps.read(f"facts-{n}").select(facts.columns) for n in range(1, run)])
        # Stored, since Spark then knows how few they are and joins them without a shuffle of the texts.
        ids = earlier.select(*POST)
        again = stored(ids.join(seen, null_safe_on(ids, seen, POST), "left_semi"), "zstd")
        both = earlier.unionByName(facts).join(again, list(POST), "left_semi")
        refreshed = stored(post_facts(both), "zstd")
        facts = facts.join(refreshed, list(POST), "left_anti").unionByName(refreshed)

    def score() -> DataFrame:
        known = None
        if run > 1:
            known = current.join(again, null_safe_on(current, again, POST), "left_semi")
            known = stored(known.select(_digest().alias("_digest")))
        rules = policy or InferencePolicy()
        return score_sentiment(
            candidates_with_facts(posts, periods, facts, seen, known, rules.partitions), client_factory,
            replace(rules, partitions=None), template=template, extraction_template=extraction_template, key_columns=KEY,
        )

    rows = steps.once(f"scored-{run}", score).withColumn("first_run", F.lit(run)).select(*columns)
    kept = None
    if run > 1:
        news = refreshed.select(*POST, F.struct(*FACTS).alias("now"))
        few = refreshed.count() <= FEW_POSTS
        kept = current.join(F.broadcast(news) if few else news, list(POST), "left")
        refresh = {c: F.when(F.isnotnull("now"), F.col(f"now.{c}")).otherwise(F.col(c)) for c in FACTS}
        kept = with_month(kept.withColumns(refresh).select(*columns))
        if not few or run % TIDY_EVERY == 0:
            rows, kept = rows.unionByName(kept.select(*columns)), None
    table.write(with_month(rows), kept)
    steps.end(f"published-{run}")
    return table.read().select(*columns)
