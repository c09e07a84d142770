"""Runs of the selection, validation and report operators over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from suara.operators import posts as P
from suara.operators import quality as Q
from suara.operators import reports as R
from suara.plans import offline
from suara.schemas import PLATFORMS
from suara.sources.sql import read_query
from suara.sources.tables import choose_platform, read_periods, read_platform_posts

#: The candidate selection for the facebook, twitter and instagram tables, written
#: against the bindings ``posts`` and ``periods``.
CANDIDATE_SQL = """
SELECT DISTINCT post_id, text, posts.entity, keyword, search_term, author.id AS author_id
FROM {posts} AS posts
LEFT JOIN {periods} AS periods
  ON posts.entity = periods.entity
 AND date_from_unix_date(CAST(floor(post_timestamp / 86400) AS INT))
     BETWEEN periods.date_from AND periods.date_to
WHERE text IS NOT NULL
"""


def platform_candidates(spark: SparkSession, tables_dir: str, platform: str) -> DataFrame:
    """Candidates of one platform under its own rule (tiktok must mention its entity)."""
    choice = choose_platform(platform)
    posts = read_platform_posts(spark, tables_dir, choice.table_platform)
    return P.candidate_posts(posts, read_periods(spark, tables_dir), choice.requires_mention)


def _twitter(spark, tables_dir):
    return read_platform_posts(spark, tables_dir, "twitter")


def _tiktok(spark, tables_dir):
    return read_platform_posts(spark, tables_dir, "tiktok")


def _all_posts(spark, tables_dir):
    return {p: read_platform_posts(spark, tables_dir, p) for p in PLATFORMS}


def project_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.project_posts(_twitter(spark, tables_dir))


def filter_text_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_text_present(_twitter(spark, tables_dir))


def filter_entity_mention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_entity_mention(_tiktok(spark, tables_dir))


def filter_entity_mention_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_entity_mention(_tiktok(spark, tables_dir), literal=True)


def join_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.join_posts_periods(_twitter(spark, tables_dir), read_periods(spark, tables_dir))


def distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distinct_posts(P.project_posts(_twitter(spark, tables_dir)))


def epoch_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _twitter(spark, tables_dir)
    return P.with_post_date(posts.select("post_id", "post_timestamp"))


def candidate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform_candidates(spark, tables_dir, "twitter")


def candidate_posts_mentioning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform_candidates(spark, tables_dir, "tiktok")


def posts_inside_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.posts_inside_periods(_twitter(spark, tables_dir), read_periods(spark, tables_dir))


def posts_outside_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.posts_outside_periods(_twitter(spark, tables_dir), read_periods(spark, tables_dir))


def read_posts_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {
        "posts": read_platform_posts(spark, tables_dir, "facebook"),
        "periods": read_periods(spark, tables_dir),
    }
    return read_query(spark, CANDIDATE_SQL, tables)


def select_platform_table(spark: SparkSession, tables_dir: str, name: str = "Twitter") -> DataFrame:
    choice = choose_platform(name)
    return read_platform_posts(spark, tables_dir, choice.table_platform)


def union_platform_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for platform in PLATFORMS:
        part = P.with_platform_id(platform_candidates(spark, tables_dir, platform), platform)
        out = part if out is None else out.unionByName(part)
    return out


def validate_post_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_post_rows(_all_posts(spark, tables_dir), read_periods(spark, tables_dir))


def validate_entity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    entities = Q.distinct_entities(_all_posts(spark, tables_dir))
    return Q.validate_entity_periods(read_periods(spark, tables_dir), entities)


def period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.period_coverage(_twitter(spark, tables_dir), read_periods(spark, tables_dir))


def entity_regex_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.entity_regex_audit(_tiktok(spark, tables_dir))


def estimate_model_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for platform in PLATFORMS:
        cands = platform_candidates(spark, tables_dir, platform)
        part = R.estimate_model_calls(cands, platform, offline.GENERAL)
        out = part if out is None else out.unionByName(part)
    return out


def entity_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    periods = read_periods(spark, tables_dir)
    out = None
    for platform, posts in _all_posts(spark, tables_dir).items():
        part = Q.entity_name_mismatches(posts, periods, platform)
        out = part if out is None else out.unionByName(part)
    return out


def daily_candidate_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_candidate_volume(_twitter(spark, tables_dir))


def approx_candidates_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for platform, posts in _all_posts(spark, tables_dir).items():
        rows = P.filter_text_present(posts)
        if choose_platform(platform).requires_mention:
            rows = P.filter_entity_mention(rows)
        part = R.approx_candidates_by_entity(P.project_posts(rows), platform)
        out = part if out is None else out.unionByName(part)
    return out


def author_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform and entity, how much of the candidates one author supplies."""
    out = None
    for platform in PLATFORMS:
        part = R.author_concentration(platform_candidates(spark, tables_dir, platform), platform)
        out = part if out is None else out.unionByName(part)
    return out
