"""Runs of the prompt, inference and scored-row report operators over a folder of tables.

All scoring here uses the offline presets (digest client, compact templates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from suara.clients.digest import DigestFieldsClient
from suara.clients.faults import FlakyClient
from suara.inference import sentiment as S
from suara.inference.client import SAFETY_OFF, Declaration
from suara.inference.policy import FAIL
from suara.inference.timing import RecordingTiming
from suara.operators import evaluation as E
from suara.operators import quality as Q
from suara.operators import reports as R
from suara.operators.mentions import monitored_entities, posts_by_named_entity
from suara.plans import offline
from suara.plans.selection import platform_candidates, union_platform_candidates
from suara.schemas import CANDIDATE_COLUMNS, PLATFORMS, SCORED_COLUMNS
from suara.sources.tables import choose_platform, read_periods, read_platform_posts


def _candidates(spark, tables_dir):
    return platform_candidates(spark, tables_dir, "twitter")


def score_candidates(
    spark: SparkSession, candidates: DataFrame, *, fail_on_zero: bool = True, **kwargs
) -> DataFrame:
    """Score candidates with the offline client and the general template."""
    policy = kwargs.pop("policy", None) or offline.policy(spark)
    kwargs.setdefault("template", offline.GENERAL)
    kwargs.setdefault("extraction_template", offline.EXTRACTION)
    return S.score_sentiment(candidates, offline.client(fail_on_zero), policy, **kwargs)


def render_general_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.render_prompt(_candidates(spark, tables_dir), offline.GENERAL)


def render_entity_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.render_prompt(_candidates(spark, tables_dir), offline.ENTITY)


def generate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    prompted = render_general_prompt(spark, tables_dir)
    return S.generate_text(prompted, offline.client(), policy=offline.policy(spark))


def render_extraction_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    replies = generate_text(spark, tables_dir).drop("prompt")
    return S.render_extraction_prompt(replies, template=offline.EXTRACTION)


def extract_structured(spark: SparkSession, tables_dir: str) -> DataFrame:
    prompts = render_extraction_prompt(spark, tables_dir)
    fields = S.extract_structured(prompts, offline.client(), policy=offline.policy(spark))
    return fields.select(*CANDIDATE_COLUMNS, "sentiment", "score")


def fields_with_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.with_field_defaults(extract_structured(spark, tables_dir))


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_candidates(spark, _candidates(spark, tables_dir))


def score_entity_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    policy = offline.policy(spark, on_error=FAIL)
    return S.score_entity_sentiment(
        _candidates(spark, tables_dir), offline.client(fail_on_zero=False), policy,
        template=offline.ENTITY, extraction_template=offline.EXTRACTION,
    )


def inference_error_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_candidates(spark, _candidates(spark, tables_dir), with_error=True)


def inference_error_strict(spark: SparkSession, tables_dir: str, fail_on_zero: bool = False) -> DataFrame:
    policy = offline.policy(spark, on_error=FAIL)
    return score_candidates(spark, _candidates(spark, tables_dir), fail_on_zero=fail_on_zero, policy=policy)


def batched_inference(
    spark: SparkSession, tables_dir: str, min_batch: int = 50, max_batch: int = 1000
) -> DataFrame:
    policy = offline.policy(spark, on_error=FAIL, min_batch=min_batch, max_batch=max_batch)
    return S.score_entity_sentiment(
        _candidates(spark, tables_dir), offline.client(fail_on_zero=False), policy,
        template=offline.ENTITY, extraction_template=offline.EXTRACTION,
    )


def inference_retry(spark: SparkSession, tables_dir: str, k: int = 2, retries: int = 5) -> DataFrame:
    """Scoring under injected rate limits on the first ``k`` attempts of each request.

    Backoff runs on a virtual clock, so the run does not wait.
    """
    policy = offline.policy(spark, retries=retries, timing=RecordingTiming())
    client = FlakyClient(offline.client(), k)
    scored = S.score_sentiment(
        _candidates(spark, tables_dir), client, policy,
        template=offline.GENERAL, extraction_template=offline.EXTRACTION, with_attempts=True,
    )
    return scored


def inference_safety_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    policy = offline.policy(spark, request_options={"safety_settings": dict(SAFETY_OFF)})
    return score_candidates(spark, _candidates(spark, tables_dir), policy=policy)


def score_each_prompt_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_candidates(spark, _candidates(spark, tables_dir), once_per_prompt=True)


def score_every_mentioned_entity(spark: SparkSession, tables_dir: str, posts: DataFrame | None = None) -> DataFrame:
    """Twitter posts scored toward each monitored entity they name; any model error fails the job.

    ``posts`` replaces the twitter table.
    """
    posts = read_platform_posts(spark, tables_dir, "twitter") if posts is None else posts
    named = posts_by_named_entity(posts, monitored_entities(read_periods(spark, tables_dir)))
    return S.score_entity_sentiment(
        named, offline.client(fail_on_zero=False), offline.policy(spark, on_error=FAIL), template=offline.ENTITY,
        extraction_template=offline.EXTRACTION, key_columns=["post_id", "text", "entity"],
    )


def compare_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where general and targeted sentiment of all platforms' candidates differ."""
    compared = S.compare_sentiment(
        union_platform_candidates(spark, tables_dir), offline.client(fail_on_zero=["general_classify"]), offline.policy(spark),
        template=offline.GENERAL, entity_template=offline.ENTITY, extraction_template=offline.EXTRACTION,
    )
    return E.scorer_differences(compared)


#: What to look for in posts that complain, as the model is told.
COMPLAINT = Declaration(
    "get_complaint",
    "get the complaint",
    T.StructType(
        [
            T.StructField("product", T.StringType(), metadata={"comment": "product meant"}),
            T.StructField("ticket", T.LongType(), metadata={"comment": "ticket number"}),
            T.StructField("urgent", T.BooleanType(), metadata={"comment": "needs an answer today"}),
        ]
    ),
)


def extract_declared_fields(spark: SparkSession, tables_dir: str, declaration: Declaration = COMPLAINT) -> DataFrame:
    """The declared fields of every facebook candidate, one request each."""
    candidates = platform_candidates(spark, tables_dir, "facebook")
    prompted = S.render_prompt(candidates, "Extract: {text}", name="extraction_prompt")
    found = S.extract_structured(prompted, DigestFieldsClient(), declaration, policy=offline.policy(spark))
    return found.drop("extraction_prompt")


def label_score_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.label_score_consistency(score_sentiment(spark, tables_dir))


def sentiment_by_entity_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = read_platform_posts(spark, tables_dir, "twitter")
    candidates = R.candidates_with_periods(posts, read_periods(spark, tables_dir))
    return R.sentiment_by_entity_period(score_candidates(spark, candidates))


def dated_scores(spark: SparkSession, tables_dir: str, platform: str) -> DataFrame:
    """A platform's scored candidates with the day each was first posted."""
    choice = choose_platform(platform)
    posts = read_platform_posts(spark, tables_dir, choice.table_platform)
    return score_candidates(spark, R.candidates_with_first_day(posts, choice.requires_mention))


def daily_sentiment_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_sentiment_by_entity(dated_scores(spark, tables_dir, "twitter"))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_score_quantiles(score_sentiment(spark, tables_dir))


def sample_posts_for_review(spark: SparkSession, tables_dir: str, k: int = 50, seed: int = 7) -> DataFrame:
    return R.sample_per_label(score_sentiment(spark, tables_dir), k=k, seed=seed)


def scored_all_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every platform's candidates scored, tagged with platform, ids as decimal text."""
    out = None
    for platform in PLATFORMS:
        scored = score_candidates(spark, platform_candidates(spark, tables_dir, platform))
        part = scored.select(
            F.lit(platform).alias("platform"), F.col("post_id").cast("string").alias("post_id"),
            *SCORED_COLUMNS[1:],
        )
        out = part if out is None else out.unionByName(part)
    return out


def error_rate_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.error_rate_by_entity(scored_all_platforms(spark, tables_dir))


def sentiment_share_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_share_by_platform(scored_all_platforms(spark, tables_dir))


def weekly_sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform, posting week and label: scored candidates and their weekly share."""
    out = None
    for platform in PLATFORMS:
        part = R.weekly_sentiment_share(dated_scores(spark, tables_dir, platform), platform)
        out = part if out is None else out.unionByName(part)
    return out
