"""Reports over posts and scored rows: volumes, coverage, error rates, estimates.

All of them are aggregations with map-side partial aggregation, so a hot entity or
day costs one partial row per task rather than one task holding the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from suara.functions.prompts import Template, render
from suara.operators.posts import (
    PERIOD_COLUMNS,
    filter_entity_mention,
    filter_text_present,
    period_match,
    project_posts,
    with_post_date,
)
from suara.schemas import CANDIDATE_COLUMNS, INFERENCE_ERROR

PERIOD_KEY = ("entity",) + PERIOD_COLUMNS


def daily_candidate_volume(posts: DataFrame) -> DataFrame:
    """Per entity and UTC posting day: rows with text, and their distinct posts."""
    rows = with_post_date(filter_text_present(posts))
    return rows.groupBy("entity", "post_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("post_id").alias("distinct_posts"),
    )


def _period_side(periods: DataFrame) -> DataFrame:
    return periods.select(
        F.col("entity").alias("_period_entity"), *[F.col(c) for c in PERIOD_COLUMNS]
    )


def period_coverage(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Each period row with the text-bearing post rows and distinct posts inside it.

    Statistics are computed once per distinct period and joined back, so a
    twice-entered period is reported twice but its posts are matched once.
    """
    rows = filter_text_present(posts).select("post_id", "entity", "post_timestamp")
    side = _period_side(periods.distinct())
    matched = rows.join(side, period_match(rows, side))
    stats = matched.groupBy("_period_entity", *PERIOD_COLUMNS).agg(
        F.count(F.lit(1)).alias("post_rows"),
        F.count_distinct("post_id").alias("distinct_posts"),
    )
    stats = stats.select(
        F.col("_period_entity").alias("_s_entity"),
        *[F.col(c).alias(f"_s_{c}") for c in PERIOD_COLUMNS],
        "post_rows",
        "distinct_posts",
    )
    on = periods["entity"].eqNullSafe(stats["_s_entity"])
    for c in PERIOD_COLUMNS:
        on = on & periods[c].eqNullSafe(stats[f"_s_{c}"])
    joined = periods.join(stats, on, "left")
    return joined.select(
        *PERIOD_KEY,
        F.coalesce("post_rows", F.lit(0)).cast("bigint").alias("post_rows"),
        F.coalesce("distinct_posts", F.lit(0)).cast("bigint").alias("distinct_posts"),
    )


def candidates_with_periods(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Each candidate with ``periods``, the distinct periods that a source row of it lies in.

    The array is as long as one entity has periods at most.
    """
    projected = project_posts(filter_text_present(posts), keep=("post_timestamp",))
    side = _period_side(periods)
    matched = projected.join(side, period_match(projected, side), "left")
    period = F.struct(F.col("_period_entity").alias("entity"), *PERIOD_COLUMNS)
    found = F.collect_set(F.when(F.col("_period_entity").isNotNull(), period))
    return matched.groupBy(*CANDIDATE_COLUMNS).agg(found.alias("periods"))


def sentiment_by_entity_period(scored: DataFrame) -> DataFrame:
    """Per period and label: scored candidates inside the period, and their share.

    ``scored`` has ``periods`` as :func:`candidates_with_periods` adds them before scoring.
    """
    labelled = scored.select(F.explode("periods").alias("period"), "sentiment").select("period.*", "sentiment")
    counts = labelled.groupBy(*PERIOD_KEY, "sentiment").agg(F.count(F.lit(1)).alias("posts"))
    per_period = Window.partitionBy(*PERIOD_KEY)
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(per_period))


def candidates_with_first_day(posts: DataFrame, require_mention: bool = False) -> DataFrame:
    """Each candidate with ``post_date``, the earliest UTC date over its source rows (null if none)."""
    rows = filter_text_present(posts)
    if require_mention:
        rows = filter_entity_mention(rows)
    rows = with_post_date(project_posts(rows, keep=("post_timestamp",)))
    return rows.groupBy(*CANDIDATE_COLUMNS).agg(F.min("post_date").alias("post_date"))


def daily_sentiment_by_entity(scored: DataFrame) -> DataFrame:
    """Per entity, first posting day and label: the number of scored candidates.

    ``scored`` has ``post_date`` as :func:`candidates_with_first_day` adds it before scoring.
    """
    return scored.groupBy("entity", "post_date", "sentiment").agg(F.count(F.lit(1)).alias("posts"))


def error_rate_by_entity(scored: DataFrame) -> DataFrame:
    """Per platform and entity: scored rows, rows marked inference_error, and the share."""
    is_error = F.col("sentiment") == F.lit(INFERENCE_ERROR)
    counts = scored.groupBy("platform", "entity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_error, 1)).alias("error_rows"),
    )
    return counts.withColumn("error_share", F.col("error_rows") / F.col("rows"))


def estimate_model_calls(
    candidates: DataFrame, platform: str, template: str | Template, calls_per_row: int = 2
) -> DataFrame:
    """What scoring ``candidates`` will cost, without calling a model.

    Candidates, distinct texts, requests (``calls_per_row`` per candidate) and the
    characters (code points) of the first-call prompts.
    """
    prompt = render(template, {c: c for c in CANDIDATE_COLUMNS})
    counts = candidates.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("text").alias("distinct_texts"),
        F.coalesce(F.sum(F.char_length(prompt)), F.lit(0)).cast("bigint").alias("prompt_chars"),
    )
    return counts.select(
        F.lit(platform).alias("platform"),
        "candidates",
        "distinct_texts",
        (F.col("candidates") * F.lit(calls_per_row)).cast("bigint").alias("requests"),
        "prompt_chars",
    )


def approx_candidates_by_entity(
    rows: DataFrame, platform: str, rsd: float = 0.02
) -> DataFrame:
    """Estimate the distinct candidates per entity with a HyperLogLog++ sketch.

    ``rows`` are selected source rows (text present, mention test applied where the
    platform needs it), before deduplication. Each column is paired with its null
    flag, so values moved between columns never look alike. Only sketches are
    shuffled, so the cost is one scan regardless of skew.
    """
    key = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in CANDIDATE_COLUMNS])
    return rows.groupBy("entity").agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("estimate")
    ).select(F.lit(platform).alias("platform"), "entity", "estimate")


def approx_score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per entity: scored rows with a score, and approximate p50 and p90 of the score.

    ``percentile_approx`` returns values present in the group, within ``1/accuracy``
    of the exact rank.
    """
    rows = scored.where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    out = rows.groupBy("entity").agg(F.count(F.lit(1)).alias("scored"), q.alias("_q"))
    return out.select(
        "entity", "scored", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def sample_per_label(
    scored: DataFrame, k: int = 50, seed: int = 0, label: str = "sentiment"
) -> DataFrame:
    """``k`` rows per label drawn uniformly without replacement (all if fewer).

    Each row gets a pseudo-random key hashed from the seed and its candidate columns,
    so the sample does not depend on partitioning. Spark applies the limit per label in
    every task before the shuffle, so no task ever holds a whole label.
    """
    key_cols = [c for c in CANDIDATE_COLUMNS if c in scored.columns]
    draw = F.xxhash64(F.lit(seed), *[F.struct(F.col(c).isNull(), F.col(c)) for c in key_cols])
    first = F.row_number().over(Window.partitionBy(label).orderBy("_draw", *key_cols))
    ranked = scored.withColumn("_draw", draw).withColumn("_rank", first)
    return ranked.where(F.col("_rank") <= k).drop("_rank", "_draw")


def sentiment_share_by_platform(scored: DataFrame) -> DataFrame:
    """Per platform and label: scored rows and their share of the platform's rows."""
    counts = scored.groupBy("platform", "sentiment").agg(F.count(F.lit(1)).alias("posts"))
    per_platform = Window.partitionBy("platform")
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(per_platform))


def author_concentration(candidates: DataFrame, platform: str) -> DataFrame:
    """Per entity: candidates, distinct authors, and the most frequent author's share.

    The top author is the non-null author with the most candidates, the smallest id
    on ties. Candidates are counted per author once; totals and top author both come
    from those counts, so the table is read once and no entity is sorted in one task.
    """
    per_author = candidates.groupBy("entity", "author_id").agg(F.count(F.lit(1)).alias("n"))
    most_first = F.struct((-F.col("n")).alias("order"), "author_id")
    totals = per_author.groupBy("entity").agg(
        F.sum("n").alias("candidates"),
        F.count("author_id").alias("authors"),
        F.min(F.when(F.col("author_id").isNotNull(), most_first)).alias("top"),
    )
    return totals.select(
        F.lit(platform).alias("platform"),
        "entity",
        "candidates",
        "authors",
        F.col("top.author_id").alias("top_author_id"),
        (F.coalesce(-F.col("top.order"), F.lit(0)) / F.col("candidates")).alias("top_author_share"),
    )


def weekly_sentiment_share(scored: DataFrame, platform: str) -> DataFrame:
    """Per week (the Monday of a candidate's first UTC posting day) and label.

    ``scored`` has ``post_date`` as :func:`candidates_with_first_day` adds it before scoring.
    ``posts``: scored candidates with the week they were first posted, ``share``:
    their fraction of that week's candidates. A candidate without a timestamp
    falls in the null week.
    """
    week = F.to_date(F.date_trunc("week", "post_date")).alias("week")
    counts = scored.groupBy(week, "sentiment").agg(F.count(F.lit(1)).alias("posts"))
    per_week = Window.partitionBy("week")
    return counts.select(
        F.lit(platform).alias("platform"),
        "week",
        "sentiment",
        "posts",
        (F.col("posts") / F.sum("posts").over(per_week)).alias("share"),
    )
