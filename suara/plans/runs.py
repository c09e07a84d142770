"""Runs of the whole scoring jobs over a folder of tables, with the offline presets.

Each run writes below ``root``; when no root is given, a new folder below the
session's checkpoint folder is used, since that is the folder the cluster shares.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from suara.clients.lexicon import LexiconClient
from suara.inference.policy import FAIL
from suara.operators import attention as A
from suara.operators.facts import observations, post_facts
from suara.plans import offline
from suara.plans.jobs import JobResult, quarantine_folder, score_posts_job, set_aside
from suara.plans.learned_labels import label_with_fewer_calls
from suara.plans.named_output import score_posts_to_files
from suara.plans.publish import publish
from suara.plans.quota import score_within_daily_quota as score_by_day
from suara.plans.selection import union_platform_candidates
from suara.plans.updates import update_published
from suara.schemas import PLATFORMS, POST_ID_TYPES, SCORED_COLUMNS, scored_schema
from suara.session import scratch_path, stored
from suara.sources.tables import choose_platform, read_periods, read_platform_posts


def run_platform_job(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    root: str | None = None,
    throttle_delay: float = 5.0,
    client_factory=None,
    **kwargs,
) -> JobResult:
    """The scoring job for platform ``name`` (unknown names read twitter)."""
    choice = choose_platform(name)
    posts = kwargs.pop("posts", None)
    if posts is None:
        posts = read_platform_posts(spark, tables_dir, choice.table_platform)
    policy = kwargs.pop("policy", None)
    if policy is None:
        policy = offline.policy(spark, throttle_delay=throttle_delay)
    return score_posts_job(
        spark,
        posts,
        read_periods(spark, tables_dir),
        choice,
        root or scratch_path(spark, "run"),
        client_factory or offline.client(),
        policy,
        template=kwargs.pop("template", offline.GENERAL),
        extraction_template=kwargs.pop("extraction_template", offline.EXTRACTION),
        **kwargs,
    )


def score_twitter_posts(spark: SparkSession, tables_dir: str, root: str | None = None,
                        throttle_delay: float = 5.0) -> DataFrame:
    return run_platform_job(spark, tables_dir, "twitter", root, throttle_delay).rows


def score_facebook_posts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return run_platform_job(spark, tables_dir, "facebook", root).rows


def score_instagram_posts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return run_platform_job(spark, tables_dir, "instagram", root).rows


def score_tiktok_posts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return run_platform_job(spark, tables_dir, "tiktok", root).rows


def score_posts_by_platform_name(
    spark: SparkSession, tables_dir: str, name: str = "twitter", root: str | None = None,
    throttle_delay: float = 5.0,
) -> DataFrame:
    rows = run_platform_job(spark, tables_dir, name, root, throttle_delay).rows
    return rows.withColumn("post_id", F.col("post_id").cast("string"))


#: For files that only the next step reads: gzip files cannot be split, so they are kept small.
COMPACT = {"compression": "gzip", "maxRecordsPerFile": "200000"}


def score_all_platforms(spark: SparkSession, tables_dir: str, root: str | None = None, writer_options: Mapping[str, str] | None = None) -> DataFrame:
    """The four platform jobs under one root; their rows tagged with the platform."""
    root = root or scratch_path(spark, "all")
    out = None
    for platform in PLATFORMS:
        rows = run_platform_job(spark, tables_dir, platform, root, writer_options=writer_options).rows
        part = rows.select(
            F.lit(platform).alias("platform"),
            F.col("post_id").cast("string").alias("post_id"),
            *SCORED_COLUMNS[1:],
        )
        out = part if out is None else out.unionByName(part)
    return out


def publish_scored_posts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All platforms scored and published with their posts' facts, as the table reads back."""
    root = root or scratch_path(spark, "published")
    posts = {p: read_platform_posts(spark, tables_dir, p) for p in PLATFORMS}
    return publish(score_all_platforms(spark, tables_dir, root, COMPACT), posts, f"{root}/published")


def update_published_posts(
    spark: SparkSession, tables_dir: str, root: str | None = None, cuts: Sequence[str] = ("2024-03-01", "2024-05-01")
) -> DataFrame:
    """The published table, built up by one update for each span of ``scraped_at`` between ``cuts``."""
    root, periods = root or scratch_path(spark, "updated"), read_periods(spark, tables_dir)
    span, out = F.lit(1), None
    for cut in cuts:
        span = span + F.coalesce(F.col("scraped_at") >= F.lit(cut).cast("timestamp_ntz"), F.lit(False)).cast("int")
    for run in range(1, len(cuts) + 2):
        posts = {p: read_platform_posts(spark, tables_dir, p).where(span == run) for p in PLATFORMS}
        out = update_published(
            posts, periods, root, run, offline.client(), offline.policy(spark),
            template=offline.GENERAL, extraction_template=offline.EXTRACTION,
        )
    return out


def score_within_daily_quota(spark: SparkSession, tables_dir: str, root: str | None = None, quota: int | None = None) -> DataFrame:
    """All platforms' candidates scored day by day; without a ``quota`` the texts are spread over eight days."""
    posts = {p: read_platform_posts(spark, tables_dir, p) for p in PLATFORMS}
    return score_by_day(
        stored(union_platform_candidates(spark, tables_dir), "zstd"), stored(post_facts(observations(posts)), "zstd"),
        root or scratch_path(spark, "quota"), offline.client(), offline.policy(spark), quota,
        template=offline.GENERAL, extraction_template=offline.EXTRACTION,
    )


def score_with_fewer_model_calls(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All platforms' candidates labelled, most of them by what was learned from the model's answers."""
    return label_with_fewer_calls(
        stored(union_platform_candidates(spark, tables_dir)), root or scratch_path(spark, "learned"),
        LexiconClient(), offline.policy(spark), template=offline.GENERAL, extraction_template=offline.EXTRACTION,
    )


def negative_post_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.negative_post_alerts(publish_scored_posts(spark, tables_dir))


def top_negative_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return A.top_negative_posts(publish_scored_posts(spark, tables_dir), k)


def period_sentiment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.period_sentiment_change(publish_scored_posts(spark, tables_dir), read_periods(spark, tables_dir))


def words_in_negative_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.words_in_negative_posts(score_all_platforms(spark, tables_dir))


def score_entity_sentiment_batched(
    spark: SparkSession, tables_dir: str, name: str = "twitter", path: str | None = None,
    min_batch: int = 50, max_batch: int = 1000,
) -> DataFrame:
    """Targeted sentiment in bounded batches, strict on errors, written to ``path``."""
    path = path or f"{scratch_path(spark, 'batched')}/inference"
    policy = offline.policy(spark, on_error=FAIL, min_batch=min_batch, max_batch=max_batch)
    result = run_platform_job(
        spark, tables_dir, name, root=path, policy=policy,
        client_factory=offline.client(fail_on_zero=False), template=offline.ENTITY,
        target="entity", output=path,
    )
    return result.rows.withColumn("post_id", F.col("post_id").cast("string"))


def run_platform_job_to_files(spark: SparkSession, tables_dir: str, name: str, root: str | None = None, **kwargs) -> JobResult:
    """The scoring job for platform ``name``, written with the options in ``writer``."""
    choice = choose_platform(name)
    posts = kwargs.pop("posts", None)
    if posts is None:
        posts = read_platform_posts(spark, tables_dir, choice.table_platform)
    return score_posts_to_files(
        spark, posts, read_periods(spark, tables_dir), choice,
        root or scratch_path(spark, "files"), kwargs.pop("client_factory", None) or offline.client(), offline.policy(spark),
        template=offline.GENERAL, extraction_template=offline.EXTRACTION, **kwargs,
    )


def score_posts_with_writer_options(
    spark: SparkSession, tables_dir: str, root: str | None = None, writer: dict | None = None
) -> DataFrame:
    """Instagram scored into four named gzip files; each row with the name of its file."""
    writer = writer or {"suffix": ".json.gz", "num_shards": 4}
    result = run_platform_job_to_files(spark, tables_dir, "instagram", root, writer=writer)
    rows = spark.read.schema(scored_schema(POST_ID_TYPES["instagram"])).json(result.output)
    return rows.select("*", F.col("_metadata.file_name").alias("file_name"))


def inference_throttle(
    spark: SparkSession, tables_dir: str, delay: float = 5.0, window: float = 60.0, partitions: int | None = None,
) -> DataFrame:
    """A twitter job that slows down while requests are rejected.

    At most ``partitions`` requests are in flight (default: one per core). The job logs the
    seconds throttled with its other metrics.
    """
    capped = {"partitions": partitions} if partitions else {}
    policy = offline.policy(spark, throttle_delay=delay, throttle_window=window, **capped)
    return run_platform_job(spark, tables_dir, "twitter", policy=policy).rows


def quarantine_dropped_posts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Tiktok rows that the selection drops, set aside beside the job's output below ``root``."""
    posts = read_platform_posts(spark, tables_dir, "tiktok")
    return set_aside(posts, quarantine_folder(root or scratch_path(spark, "dropped"), "tiktok"))


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("classify_requests", T.LongType()),
        T.StructField("extract_requests", T.LongType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("error_rows", T.LongType()),
        T.StructField("throttled_secs", T.DoubleType()),
    ]
)


def inference_call_metrics(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The counts of one twitter job, observed during its writes (one row)."""
    result = run_platform_job(spark, tables_dir, "twitter", root)
    m = result.metrics
    row = (m.rows_in, m.rows, m.classify_requests, m.extract_requests, m.failed_rows,
           m.error_rows, float(m.throttled_secs))
    return spark.createDataFrame([row], METRICS_SCHEMA)
