"""Data-quality checks on posts, periods and scored rows.

Each check is one aggregation or one filter over the whole table, so it can run
before a scoring job and costs a small fraction of it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suara.functions.text import is_blank, mentions_literal, mentions_regex
from suara.schemas import INFERENCE_ERROR, LABELS

#: Issues counted by :func:`post_row_issues`, in report order.
POST_ROW_ISSUES: tuple[str, ...] = (
    "null_text",
    "blank_text",
    "null_entity",
    "entity_without_period",
    "null_timestamp",
    "null_author_id",
    "repeated_row",
)

#: Writes a row so that different rows differ: nulls named, times to the microsecond.
ROW_AS_TEXT = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _period_entities(periods: DataFrame) -> DataFrame:
    return periods.select(F.col("entity").alias("_known_entity")).where("_known_entity IS NOT NULL").distinct()


def post_row_issues(posts: DataFrame, periods: DataFrame, platform: str) -> DataFrame:
    """Count one platform's raw rows per issue, zero counts included.

    A single aggregation groups identical rows by a digest of all columns and counts
    them, so repeated rows are ``rows - groups``; every other issue is a sum over the
    groups weighted by their counts. Only digests, entities and flags are shuffled, never
    texts. Rows may count under several issues.
    """
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in posts.columns]), ROW_AS_TEXT)
    checked = posts.select(
        F.sha2(row, 256).alias("_row"),
        "entity",
        F.col("text").isNull().alias("_null_text"),
        is_blank("text").alias("_blank_text"),
        F.col("post_timestamp").isNull().alias("_null_timestamp"),
        F.col("author.id").isNull().alias("_null_author_id"),
    )
    grouped = checked.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("_n"))
    known = _period_entities(periods)
    grouped = grouped.join(known, grouped["entity"] == known["_known_entity"], "left")
    n = F.col("_n")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    counts = grouped.agg(
        weighted(F.col("_null_text")).alias("null_text"),
        weighted(F.col("_blank_text")).alias("blank_text"),
        weighted(F.col("entity").isNull()).alias("null_entity"),
        weighted(F.col("entity").isNotNull() & F.col("_known_entity").isNull()).alias(
            "entity_without_period"
        ),
        weighted(F.col("_null_timestamp")).alias("null_timestamp"),
        weighted(F.col("_null_author_id")).alias("null_author_id"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
    )
    stacked = ", ".join(f"'{i}', {i}" for i in POST_ROW_ISSUES)
    return counts.select(
        F.lit(platform).alias("platform"),
        F.expr(f"stack({len(POST_ROW_ISSUES)}, {stacked}) AS (issue, rows)"),
    )


def validate_post_rows(tables: Mapping[str, DataFrame], periods: DataFrame) -> DataFrame:
    """:func:`post_row_issues` for each platform in ``tables``, in one result."""
    out = None
    for platform, posts in tables.items():
        part = post_row_issues(posts, periods, platform)
        out = part if out is None else out.unionByName(part)
    return out


def validate_entity_periods(periods: DataFrame, post_entities: DataFrame) -> DataFrame:
    """One row per period row and issue it has; a twice-entered row yields its flags twice.

    Issues: ``inverted`` (from after to), ``open_ended`` (no end), ``duplicate``
    (another row with the same entity and bounds), ``overlap`` (another row of the
    same entity shares a day; an open end is unbounded, inverted rows share none) and
    ``no_posts`` (no posts table has the entity exactly). ``post_entities`` has one
    column ``entity`` listing the entities seen in posts. Rows are first grouped by
    their bounds, so twice-entered rows need no row identity; the calendar is small
    and its self-join runs as a broadcast.
    """
    inverted = F.coalesce(F.col("date_from") > F.col("date_to"), F.lit(False))
    bounds = periods.groupBy("entity", "date_from", "date_to").agg(
        F.count(F.lit(1)).alias("_twins")
    ).withColumn("_inverted", inverted)
    valid = bounds.where(~F.col("_inverted"))
    other = valid.select(
        F.col("entity").alias("_o_entity"),
        F.col("date_from").alias("_o_from"),
        F.col("date_to").alias("_o_to"),
        F.col("_twins").alias("_o_twins"),
    )
    far = F.lit("9999-12-31").cast("date")
    shares_day = (
        (valid["entity"] == other["_o_entity"])
        & (valid["date_from"] <= F.coalesce(other["_o_to"], far))
        & (other["_o_from"] <= F.coalesce(valid["date_to"], far))
    )
    # Each bound shares its days with itself, so more than one sharing row
    # (its twins included) means another row overlaps it.
    sharing = valid.join(other, shares_day).groupBy("entity", "date_from", "date_to").agg(
        F.sum("_o_twins").alias("_sharing")
    )
    sharing = sharing.select(
        F.col("entity").alias("_s_entity"),
        F.col("date_from").alias("_s_from"),
        F.col("date_to").alias("_s_to"),
        "_sharing",
    )
    bounds = bounds.join(
        sharing,
        bounds["entity"].eqNullSafe(sharing["_s_entity"])
        & bounds["date_from"].eqNullSafe(sharing["_s_from"])
        & bounds["date_to"].eqNullSafe(sharing["_s_to"]),
        "left",
    )
    bounds = bounds.select(
        F.col("entity").alias("_b_entity"),
        F.col("date_from").alias("_b_from"),
        F.col("date_to").alias("_b_to"),
        "_twins",
        "_inverted",
        F.coalesce(F.col("_sharing"), F.lit(0)).alias("_sharing"),
    )
    rows = periods.join(
        bounds,
        periods["entity"].eqNullSafe(bounds["_b_entity"])
        & periods["date_from"].eqNullSafe(bounds["_b_from"])
        & periods["date_to"].eqNullSafe(bounds["_b_to"]),
    )

    seen = post_entities.select(F.col("entity").alias("_seen")).where("_seen IS NOT NULL").distinct()
    rows = rows.join(seen, rows["entity"] == seen["_seen"], "left")

    issues = F.array_compact(
        F.array(
            F.when(F.col("_inverted"), F.lit("inverted")),
            F.when(F.col("date_to").isNull(), F.lit("open_ended")),
            F.when(F.col("_twins") > 1, F.lit("duplicate")),
            F.when(F.col("_sharing") > 1, F.lit("overlap")),
            F.when(F.col("_seen").isNull(), F.lit("no_posts")),
        )
    )
    return rows.select(
        "entity", "date_from", "date_to", "period_name", F.explode(issues).alias("issue")
    )


def distinct_entities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct entity values over several posts tables."""
    out = None
    for posts in tables.values():
        part = posts.select("entity").distinct()
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def entity_name_mismatches(posts: DataFrame, periods: DataFrame, platform: str) -> DataFrame:
    """Entity values of ``posts`` matching no period entity exactly, with a near match.

    The near match is the smallest period entity equal to the value once both are
    trimmed of white space and lower-cased. Rows are counted first (partial
    aggregation), so only one row per distinct entity reaches the joins.
    """
    counts = posts.where(F.col("entity").isNotNull()).groupBy("entity").agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = _period_entities(periods)
    unknown = counts.join(known, counts["entity"] == known["_known_entity"], "left_anti")

    def norm(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    near = known.select(F.col("_known_entity").alias("_near"), norm("_known_entity").alias("_key"))
    matched = unknown.join(near, norm(unknown["entity"]) == near["_key"], "left")
    return matched.groupBy("entity", "rows").agg(F.min("_near").alias("near_match")).select(
        F.lit(platform).alias("platform"), "entity", F.col("rows").cast("bigint"), "near_match"
    )


def entity_regex_audit(posts: DataFrame) -> DataFrame:
    """Per entity, rows where the pattern and the plain-text mention tests disagree."""
    present = F.col("text").isNotNull()
    regex = F.coalesce(mentions_regex("text", "entity"), F.lit(False))
    literal = F.coalesce(mentions_literal("text", "entity"), F.lit(False))

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, 1)), F.lit(0)).cast("bigint")

    return posts.where(F.col("entity").isNotNull()).groupBy("entity").agg(
        count_if(present).alias("rows"),
        count_if(present & regex & ~literal).alias("regex_only"),
        count_if(present & literal & ~regex).alias("literal_only"),
    )


def quarantine_dropped(posts: DataFrame, literal: bool = False) -> DataFrame:
    """Rows the mention-requiring selection drops, each with the first reason that applies.

    Reasons: ``null_text``, ``null_entity``, ``no_mention``. These rows and the rows
    passing the mention test are together exactly the input.
    """
    test = mentions_literal("text", "entity") if literal else mentions_regex("text", "entity")
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("entity").isNull(), F.lit("null_entity"))
        .when(~test, F.lit("no_mention"))
    )
    return posts.withColumn("reason", reason).where(F.col("reason").isNotNull())


def label_score_consistency(
    scored: DataFrame, neutral_band: tuple[float, float] = (-0.2, 0.2)
) -> DataFrame:
    """Scored rows whose label and score break the prompt's rules, once per reason.

    ``unknown_label``: not exactly one of the labels or ``inference_error``;
    ``neutral_out_of_band``: ``netral`` with a score outside the band;
    ``error_with_score``: ``inference_error`` with a score.
    """
    allowed = list(LABELS) + [INFERENCE_ERROR]
    sentiment, score = F.col("sentiment"), F.col("score")
    lo, hi = neutral_band
    reasons = F.array_compact(
        F.array(
            F.when(sentiment.isNull() | ~sentiment.isin(allowed), F.lit("unknown_label")),
            F.when(
                (sentiment == "netral") & score.isNotNull() & ~score.between(lo, hi),
                F.lit("neutral_out_of_band"),
            ),
            F.when((sentiment == INFERENCE_ERROR) & score.isNotNull(), F.lit("error_with_score")),
        )
    )
    return scored.select("*", F.explode(reasons).alias("reason"))
