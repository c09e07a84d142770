"""Scoring over several days under a daily quota, the most engaged texts first."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suara.functions.prompts import EXTRACTION_TEMPLATE, GENERAL_TEMPLATE, render
from suara.inference.client import ModelClient
from suara.inference.policy import InferencePolicy
from suara.inference.sentiment import score_sentiment
from suara.operators.facts import with_facts
from suara.plans.steps import Steps
from suara.session import stored


def texts_by_engagement(candidates: DataFrame, facts: DataFrame, template: str = GENERAL_TEMPLATE) -> DataFrame:
    """Each distinct text with the most likes plus shares of its posts, and its prompt's size."""
    likes, shares = (F.coalesce(F.col(c), F.lit(0)) for c in ("likes", "shares"))
    texts = with_facts(candidates, facts).groupBy("text").agg(F.max(likes + shares).alias("engagement"))
    return texts.withColumn("size", F.length(render(template, {"text": "text"})).cast("long"))


def plan_days(texts: DataFrame, quota: int | None = None, days: int = 8) -> DataFrame:
    """Deal texts out to days: ``text`` and ``day``, from 1.

    Texts are taken by engagement, highest first, and then by text. A day starts no text once
    its ``quota`` of prompt characters is used up; what its last text takes beyond that counts
    toward the next day. Without a quota it is what spreads all texts over ``days`` days.

    The sizes are summed up in ranges of this order, and then within each range, so no task
    sees more than one range. Texts are shuffled only once, to bring them in order; a day is a
    stretch of places in it.
    """
    order = [F.desc("engagement"), F.asc("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ordered.select("text", "size", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")), "zstd")
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("used"))
    if quota is None:
        total = ranges.agg(F.sum("used")).first()[0] or 0
        quota = max(1, -(-total // days))
    # One row per range: few enough for one task.
    earlier = F.sum("used").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("range", F.coalesce(earlier, F.lit(0)).alias("start"))
    inside = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    day = (F.floor(before / F.lit(quota)) + 1).cast("int")
    dealt = ranged.select("range", "place", "size").join(starts, "range").select("range", "place", day.alias("day"))
    stretches = dealt.groupBy("range", "day").agg(F.min("place").alias("begin"), F.max("place").alias("end"))
    return ranged.join(stretches, "range").where("place BETWEEN begin AND end").select("text", "day")


def score_within_daily_quota(
    candidates: DataFrame,
    facts: DataFrame,
    path: str,
    client_factory: Callable[[], ModelClient],
    policy: InferencePolicy | None = None,
    quota: int | None = None,
    days: int | None = None,
    template: str = GENERAL_TEMPLATE,
    extraction_template: str = EXTRACTION_TEMPLATE,
) -> DataFrame:
    """Score the next ``days`` days' texts (default: all that are left); returns all rows scored so far.

    The plan is made by the first call and kept below ``path`` with every day's results, so
    later calls go on where the last one ended and send no text again. Returned are the
    candidates whose text has been scored, with ``sentiment``, ``score`` and the ``day`` of
    their text. Candidates that share a text share its result.
    """
    steps = Steps(candidates.sparkSession, path)
    plan = steps.once("plan", lambda: plan_days(texts_by_engagement(candidates, facts, template), quota))
    planned = [row.day for row in plan.select("day").distinct().orderBy("day").collect()]
    left = [day for day in planned if not steps.ended(f"day-{day}")]
    for day in left[:days]:
        texts = plan.where(F.col("day") == day)
        steps.once(f"day-{day}", lambda: score_sentiment(
            texts, client_factory, policy, template=template, extraction_template=extraction_template, key_columns=["text"],
        ))
    results = plan.sparkSession.createDataFrame([], "text string, day int, sentiment string, score double")
    for day in planned:
        if steps.ended(f"day-{day}"):
            results = results.unionByName(steps.read(f"day-{day}"))
    return candidates.join(results, "text").select(*candidates.columns, "sentiment", "score", "day")
