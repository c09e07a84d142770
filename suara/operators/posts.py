"""Candidate selection: which post rows are sent to the model.

The selection is, per platform::

    SELECT DISTINCT post_id, text, posts.entity, keyword, search_term,
                    author.id AS author_id
    FROM posts LEFT JOIN periods
      ON posts.entity = periods.entity
     AND utc_date(post_timestamp) BETWEEN periods.date_from AND periods.date_to
    WHERE text IS NOT NULL [AND text mentions entity]

The left join keeps every post and no period column is selected, so the join
removes nothing; Spark's optimizer drops it from the plan. The operators below keep
the join in the logical plan all the same, so that a caller who selects period
columns or asks for ``how="left_semi"`` gets the period rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suara.functions.dates import utc_date
from suara.functions.text import mentions
from suara.schemas import CANDIDATE_COLUMNS

PERIOD_COLUMNS = ("date_from", "date_to", "period_name")


def project_posts(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The six candidate columns, ``author.id`` flattened to ``author_id``.

    ``keep`` names further columns of ``posts`` to carry along.
    """
    cols = [F.col(c) for c in CANDIDATE_COLUMNS[:-1]]
    cols.append(F.col("author.id").alias("author_id"))
    return posts.select(*cols, *keep)


def filter_text_present(posts: DataFrame) -> DataFrame:
    """Drop rows with null text; empty and blank text stay."""
    return posts.where(F.col("text").isNotNull())


def filter_entity_mention(posts: DataFrame, literal: bool = False) -> DataFrame:
    """Keep rows whose text mentions their own entity (see :func:`mentions`)."""
    return posts.where(mentions("text", "entity", literal=literal))


def with_post_date(df: DataFrame, name: str = "post_date") -> DataFrame:
    """Add the UTC posting date of ``post_timestamp``."""
    return df.withColumn(name, utc_date("post_timestamp"))


def distinct_posts(rows: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Each distinct candidate tuple once, nulls equal; other columns are dropped.

    Columns named in ``also`` count as part of the tuple and come first.
    """
    return rows.select(*also, *CANDIDATE_COLUMNS).distinct()


def _period_side(periods: DataFrame) -> DataFrame:
    return periods.select(
        F.col("entity").alias("_period_entity"),
        *[F.col(c) for c in PERIOD_COLUMNS],
    )


def period_match(posts: DataFrame, side: DataFrame) -> Column:
    """The period rule: equal entity, UTC post date within both inclusive bounds.

    A null entity, timestamp or bound never matches, and neither does an inverted
    period, because ``BETWEEN`` on nulls or on an empty range is not true.
    """
    day = utc_date(posts["post_timestamp"])
    return (posts["entity"] == side["_period_entity"]) & day.between(
        side["date_from"], side["date_to"]
    )


def join_periods(posts: DataFrame, periods: DataFrame, how: str = "left") -> DataFrame:
    """Attach each post row to every period of its entity that contains its UTC date.

    ``posts`` must have ``entity`` and ``post_timestamp``. With ``how="left"`` a row
    with no match appears once with null period columns; overlapping or twice-entered
    periods repeat a row. ``left_semi`` keeps only matching rows, each once.
    Spark broadcasts the calendar if its measured size allows; otherwise the join
    shuffles on the entity, and adaptive execution splits a frequent one.
    """
    side = _period_side(periods)
    joined = posts.join(side, period_match(posts, side), how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    return joined.drop("_period_entity")


def join_posts_periods(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Project the posts, then left-join the periods; the shape of the period view."""
    projected = project_posts(posts, keep=("post_timestamp",))
    return join_periods(projected, periods, "left")


def candidate_posts(
    posts: DataFrame,
    periods: DataFrame,
    require_mention: bool = False,
    literal: bool = False,
) -> DataFrame:
    """The standard selection: distinct candidates with non-null text.

    With ``require_mention`` (the tiktok rule) each source row must also mention its
    entity, as a pattern unless ``literal``. The row filters run before the period
    join and the deduplication, and the join carries no column into the result.
    """
    return distinct_candidates(candidate_rows(posts, require_mention, literal), periods)


def candidate_rows(posts: DataFrame, require_mention: bool = False, literal: bool = False) -> DataFrame:
    """The source rows that give candidates, repeats included, with their ``post_timestamp``."""
    rows = filter_text_present(posts)
    if require_mention:
        rows = filter_entity_mention(rows, literal=literal)
    return project_posts(rows, keep=("post_timestamp",))


def distinct_candidates(rows: DataFrame, periods: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The distinct candidates of :func:`candidate_rows`; ``also`` as in :func:`distinct_posts`.

    Rows that are already partitioned by some of these columns are not shuffled again.
    """
    side = _period_side(periods)
    return distinct_posts(rows.join(side, period_match(rows, side), "left"), also)


def flag_in_period(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Candidates with ``in_period``: does any source row match any period?

    One pass and one aggregation: each text-bearing source row is left-joined to the
    (broadcast) periods, then the rows are grouped by the six candidate columns.
    """
    projected = project_posts(filter_text_present(posts), keep=("post_timestamp",))
    side = _period_side(periods)
    joined = projected.join(side, period_match(projected, side), "left")
    return joined.groupBy(*CANDIDATE_COLUMNS).agg(
        F.max(F.col("_period_entity").isNotNull()).alias("in_period")
    )


def posts_inside_periods(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Candidates with at least one source row inside a period of their entity."""
    flagged = flag_in_period(posts, periods)
    return flagged.where("in_period").select(*CANDIDATE_COLUMNS)


def posts_outside_periods(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Candidates none of whose source rows falls inside a period; still scored."""
    flagged = flag_in_period(posts, periods)
    return flagged.where(~F.col("in_period")).select(*CANDIDATE_COLUMNS)


def with_platform_id(df: DataFrame, platform: str) -> DataFrame:
    """Tag rows with their platform and write ``post_id`` as its exact decimal text."""
    return df.select(
        F.lit(platform).alias("platform"),
        F.col("post_id").cast("string").alias("post_id"),
        *[c for c in df.columns if c != "post_id"],
    )
