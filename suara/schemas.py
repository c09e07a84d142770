"""Declared schemas and column names shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

#: The six columns that identify a candidate post. ``post_id`` is not a key on its
#: own: a post found under two keywords is two candidates.
CANDIDATE_COLUMNS: tuple[str, ...] = (
    "post_id",
    "text",
    "entity",
    "keyword",
    "search_term",
    "author_id",
)

#: Columns the scorer adds to a candidate.
SCORE_COLUMNS: tuple[str, ...] = ("sentiment", "score")

SCORED_COLUMNS: tuple[str, ...] = CANDIDATE_COLUMNS + SCORE_COLUMNS

#: Label written when a model call fails or returns no sentiment.
INFERENCE_ERROR = "inference_error"

#: The labels the prompts ask for.
LABELS: tuple[str, ...] = ("positif", "negatif", "netral")

#: The platforms with a posts table of their own, in the order jobs report them.
PLATFORMS: tuple[str, ...] = ("facebook", "twitter", "instagram", "tiktok")

AUTHOR = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("verified", T.BooleanType()),
    ]
)


def posts_schema(post_id_type: T.DataType = T.StringType()) -> T.StructType:
    """Schema of a platform posts table; tiktok stores ``post_id`` as ``bigint``."""
    return T.StructType(
        [
            T.StructField("post_id", post_id_type),
            T.StructField("text", T.StringType()),
            T.StructField("entity", T.StringType()),
            T.StructField("keyword", T.StringType()),
            T.StructField("search_term", T.StringType()),
            T.StructField("author", AUTHOR),
            T.StructField("post_timestamp", T.LongType()),
            T.StructField("lang", T.StringType()),
            T.StructField("like_count", T.LongType()),
            T.StructField("share_count", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("scraped_at", T.TimestampNTZType()),
        ]
    )


#: Declared post-id type per platform table.
POST_ID_TYPES: dict[str, T.DataType] = {
    "facebook": T.StringType(),
    "twitter": T.StringType(),
    "instagram": T.StringType(),
    "tiktok": T.LongType(),
}

PERIODS = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("period_name", T.StringType()),
    ]
)


def scored_schema(post_id_type: T.DataType = T.StringType()) -> T.StructType:
    """Schema of scored rows as written to and read back from JSON Lines."""
    fields = [T.StructField("post_id", post_id_type)]
    fields += [T.StructField(c, T.StringType()) for c in CANDIDATE_COLUMNS[1:]]
    fields += [
        T.StructField("sentiment", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
    return T.StructType(fields)
