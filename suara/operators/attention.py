"""Reports for the people who answer posts: where negative posts gather, and which come first.

They read published rows: scored candidates of all platforms with the facts of their posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from suara.functions.text import lower_case
from suara.operators.posts import PERIOD_COLUMNS
from suara.schemas import INFERENCE_ERROR

NEGATIVE = "negatif"
#: What makes a post: one found under several keywords is one post.
POST_TEXT = ("platform", "post_id", "text")


def negative_post_alerts(published: DataFrame, days: int = 28, least: int = 3, factor: float = 3.0) -> DataFrame:
    """Per entity and day with negative posts, whether they are far more than in the ``days`` before.

    ``baseline`` is the mean number of negative posts on these calendar days, of which those
    without any count as zero. ``alert`` needs ``least`` posts and more than ``factor`` times
    the baseline. A post counts once per entity and day; rows without a date are left out.
    """
    rows = published.where((F.col("sentiment") == NEGATIVE) & F.col("post_date").isNotNull())
    posts = rows.select("entity", "post_date", "platform", "post_id").distinct()
    daily = posts.groupBy("entity", "post_date").agg(F.count("*").alias("negatives"))
    before = Window.partitionBy("entity").orderBy(F.unix_date("post_date")).rangeBetween(-days, -1)
    baseline = F.coalesce(F.sum("negatives").over(before), F.lit(0)) / F.lit(float(days))
    alert = (F.col("negatives") >= least) & (F.col("negatives") > factor * F.col("baseline"))
    return daily.withColumn("baseline", baseline).withColumn("alert", alert)


def top_negative_posts(published: DataFrame, k: int = 10) -> DataFrame:
    """Per entity the ``k`` negative posts with most likes and shares, ``rank`` from 1.

    Ties go by platform, post id and text. Each task keeps ``k`` posts an entity before they
    are shuffled, so a hot entity costs no more than others.
    """
    engagement = F.coalesce("likes", F.lit(0)) + F.coalesce("shares", F.lit(0))
    rows = published.where(F.col("sentiment") == NEGATIVE)
    posts = rows.select("entity", *POST_TEXT, engagement.alias("engagement"), "post_date", "url").distinct()
    order = Window.partitionBy("entity").orderBy(F.desc("engagement"), *POST_TEXT)
    ranked = posts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("entity", "rank", *POST_TEXT, "engagement", "post_date", "url")


def _judged_posts(rows: DataFrame, *keep: str) -> DataFrame:
    """Each post once per entity, ``negative`` if any of its rows is; failed rows are left out."""
    judged = rows.where(F.col("sentiment").isNotNull() & (F.col("sentiment") != INFERENCE_ERROR))
    negative = F.max(F.col("sentiment") == NEGATIVE).alias("negative")
    return judged.groupBy("entity", *POST_TEXT).agg(negative, *[F.first(c).alias(c) for c in keep])


def period_sentiment_change(published: DataFrame, periods: DataFrame) -> DataFrame:
    """Per reporting period, posts and negative share within it and in as many days before it.

    Repeated periods count once; open-ended and inverted ones are left out. A period without
    posts has zero counts and null shares. Posts are counted by entity and day first, so what
    meets the periods does not grow with a day's posts.
    """
    posts = _judged_posts(published.where(F.col("post_date").isNotNull()), "post_date")
    daily = posts.groupBy(F.col("entity").alias("_entity"), "post_date").agg(
        F.count("*").alias("posts"), F.count_if("negative").alias("negatives")
    )
    spans = periods.distinct().where(F.col("date_to") >= F.col("date_from"))
    begin = F.expr("date_sub(date_from, datediff(date_to, date_from) + 1)")
    near = (F.col("entity") == F.col("_entity")) & F.col("post_date").between(begin, F.col("date_to"))
    during = F.col("post_date") >= F.col("date_from")

    def total(name: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))

    def share(when: Column) -> Column:
        return F.try_divide(total("negatives", when), total("posts", when))

    return spans.join(daily, near, "left").groupBy("entity", *PERIOD_COLUMNS).agg(
        total("posts", ~during).alias("posts_before"),
        share(~during).alias("share_before"),
        total("posts", during).alias("posts_during"),
        share(during).alias("share_during"),
    )


def post_words(text: Column | str) -> Column:
    """The different words of a post in lower case, without links and handles."""
    plain = F.regexp_replace(lower_case(text), r"https?://\S*", " ")
    return F.array_distinct(F.regexp_extract_all(F.regexp_replace(plain, r"@\S*", " "), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))


def words_in_negative_posts(scored: DataFrame, least: int = 5) -> DataFrame:
    """Per entity, the words of at least ``least`` negative posts, and how much they mark them.

    ``lift`` is the share of the entity's negative posts that have the word, divided by that
    of its other posts, and null if none of these has it.
    """
    posts = _judged_posts(scored)
    count = [F.count_if("negative").alias("negatives"), F.count_if(~F.col("negative")).alias("others")]
    totals = posts.groupBy(F.col("entity").alias("_entity")).agg(*[c.alias(f"all_{n}") for c, n in zip(count, ("negatives", "others"))])
    words = posts.select("entity", "negative", F.explode(post_words("text")).alias("word")).groupBy("entity", "word").agg(*count)
    marked = words.where(F.col("negatives") >= least).join(totals, F.col("entity").eqNullSafe(F.col("_entity")))
    lift = F.try_divide(F.col("negatives") / F.col("all_negatives"), F.try_divide("others", "all_others"))
    return marked.select("entity", "word", "negatives", "others", lift.alias("lift"))
