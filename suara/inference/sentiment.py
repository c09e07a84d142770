"""Sentiment scoring: classify in free text, then extract typed fields.

Two requests per row: the first asks for a label and a
score in prose, the second offers the model a function schema with two optional
fields, ``sentiment`` (text) and ``score`` (number), and reads the arguments back.
A missing sentiment becomes ``inference_error``; a missing score stays null; any
failed call marks the row ``inference_error`` with a null score, unless the policy
says to fail the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from suara.functions.prompts import (
    ENTITY_TEMPLATE,
    EXTRACTION_TEMPLATE,
    GENERAL_TEMPLATE,
    render,
)
from suara.inference.client import Declaration, ModelClient
from suara.inference.policy import FAIL, InferencePolicy
from suara.inference.runner import EXTRACT, GENERATE, METRICS, ModelCall, deal_out, run_model_calls
from suara.schemas import CANDIDATE_COLUMNS, INFERENCE_ERROR

#: What the model reports through a function call; both fields are optional.
SENTIMENT_FIELDS = T.StructType(
    [
        T.StructField("sentiment", T.StringType(), metadata={"comment": "label: positif, negatif or netral"}),
        T.StructField("score", T.DoubleType(), metadata={"comment": "number from -1 to 1 that goes with the label"}),
    ]
)
SENTIMENT = Declaration("report_sentiment", "Report the sentiment that an analysis of a text found.", SENTIMENT_FIELDS)

PROMPT = "_prompt"
REPLY = "_reply"


def render_prompt(
    df: DataFrame,
    template: str = GENERAL_TEMPLATE,
    name: str = "prompt",
    text: str = "text",
    entity: str = "entity",
    null_text: str = "None",
) -> DataFrame:
    """Add ``name``: ``template`` filled with the row's ``{text}`` and ``{entity}``."""
    return df.withColumn(name, render(template, {"text": text, "entity": entity}, null_text))


def render_extraction_prompt(
    df: DataFrame, reply: str = "reply", template: str = EXTRACTION_TEMPLATE,
    name: str = "extraction_prompt",
) -> DataFrame:
    """Add ``name``: ``template`` filled with ``{reply}``; a null reply gives null."""
    return df.withColumn(name, render(template, {"reply": reply}, null_text=None))


def generate_text(
    df: DataFrame,
    client_factory: Callable[[], ModelClient],
    prompt: str = "prompt",
    output: str = "reply",
    policy: InferencePolicy | None = None,
    key_columns: Sequence[str] = CANDIDATE_COLUMNS,
) -> DataFrame:
    """Send each row's prompt and add the reply text (null when the request failed)."""
    call = ModelCall("classify", GENERATE, prompt_column=prompt, output=output)
    return run_model_calls(
        df, [call], client_factory, policy or InferencePolicy(), key_columns,
        error_column=None, attempts_column=None, metrics_column=None,
    )


def extract_structured(
    df: DataFrame,
    client_factory: Callable[[], ModelClient],
    declaration: Declaration = SENTIMENT,
    prompt: str = "extraction_prompt",
    policy: InferencePolicy | None = None,
    key_columns: Sequence[str] = CANDIDATE_COLUMNS,
) -> DataFrame:
    """Offer a declared function and add its fields, typed; no defaults applied.

    A field is null when the model leaves it out or gives a value of another kind,
    and every field is null when the prompt is null (no request is sent).
    """
    call = ModelCall("extract", EXTRACT, prompt_column=prompt, declaration=declaration)
    return run_model_calls(
        df, [call], client_factory, policy or InferencePolicy(), key_columns,
        error_column=None, attempts_column=None, metrics_column=None,
    )


def with_field_defaults(df: DataFrame) -> DataFrame:
    """Missing sentiment becomes ``inference_error``; the score is left as it is."""
    return df.withColumn("sentiment", F.coalesce(F.col("sentiment"), F.lit(INFERENCE_ERROR)))


def score_sentiment(
    df: DataFrame,
    client_factory: Callable[[], ModelClient],
    policy: InferencePolicy | None = None,
    template: str = GENERAL_TEMPLATE,
    extraction_template: str = EXTRACTION_TEMPLATE,
    target: str | None = None,
    null_text: str = "None",
    key_columns: Sequence[str] = CANDIDATE_COLUMNS,
    once_per_prompt: bool = False,
    with_error: bool = False,
    with_attempts: bool = False,
    with_metrics: bool = False,
    requests_observation=None,
) -> DataFrame:
    """Add ``sentiment`` and ``score`` to every row; all input columns pass through.

    ``target`` names the column holding the entity the sentiment is about (for the
    targeted template). With ``once_per_prompt`` each distinct prompt is scored once
    and its result joined back to every row that shares it; identical reposts and
    posts found under several keywords then cost one pair of requests.
    ``with_error`` adds the failure cause, ``with_attempts`` the number of requests
    sent, ``with_metrics`` the per-row counters in ``_inference``. Rows that bring this column
    from an earlier run have their attempts counted on, except with ``once_per_prompt``.
    ``requests_observation`` (a ``pyspark.sql.Observation``) receives the request
    counts of the run, observed where each request appears once (per distinct
    prompt when ``once_per_prompt``), as ``classify_requests``,
    ``extract_requests``, ``failed_requests`` and ``throttled_secs``.
    """
    policy = policy or InferencePolicy()
    columns = {"text": "text", "entity": target or "entity"}
    prompt = render(template, columns, null_text)
    calls = [
        ModelCall("classify", GENERATE, prompt_column=PROMPT, output=REPLY),
        ModelCall("extract", EXTRACT, template=extraction_template, declaration=SENTIMENT),
    ]
    if once_per_prompt:
        prompted = df.withColumn(PROMPT, prompt).drop(METRICS)
        prompts = prompted.select(PROMPT).distinct()
        scored_prompts = _observe_requests(
            run_model_calls(prompts, calls, client_factory, policy, [PROMPT]), requests_observation
        )
        results = scored_prompts.select(
            F.col(PROMPT).alias("_p"), "sentiment", "score", "error", "attempts", METRICS
        )
        scored = prompted.join(results, prompted[PROMPT].eqNullSafe(results["_p"]), "left")
    else:
        prompted = deal_out(df, policy, key_columns).withColumn(PROMPT, prompt)
        scored = _observe_requests(
            run_model_calls(prompted, calls, client_factory, policy, key_columns), requests_observation
        )

    failed = F.col("error").isNotNull()
    out = [F.col(c) for c in df.columns if c != METRICS]
    out.append(F.when(failed, F.lit(INFERENCE_ERROR)).otherwise(
        F.coalesce(F.col("sentiment"), F.lit(INFERENCE_ERROR))).alias("sentiment"))
    out.append(F.when(failed, F.lit(None).cast("double")).otherwise(F.col("score")).alias("score"))
    if with_error:
        out.append(F.col("error"))
    if with_attempts:
        out.append(F.col("attempts"))
    if with_metrics:
        out.append(F.col(METRICS))
    return scored.select(*out)


def _observe_requests(df: DataFrame, observation) -> DataFrame:
    if observation is None:
        return df
    m = F.col(METRICS)
    return df.observe(
        observation,
        F.coalesce(F.sum(m["classify_attempts"]), F.lit(0)).alias("classify_requests"),
        F.coalesce(F.sum(m["extract_attempts"]), F.lit(0)).alias("extract_requests"),
        F.count(F.when(m["failed"], 1)).alias("failed_requests"),
        F.coalesce(F.sum(m["throttled_secs"]), F.lit(0.0)).alias("throttled_secs"),
    )


def compare_sentiment(
    df: DataFrame,
    client_factory: Callable[[], ModelClient],
    policy: InferencePolicy | None = None,
    template: str = GENERAL_TEMPLATE,
    entity_template: str = ENTITY_TEMPLATE,
    extraction_template: str = EXTRACTION_TEMPLATE,
    null_text: str = "None",
    key_columns: Sequence[str] = CANDIDATE_COLUMNS,
) -> DataFrame:
    """Score every row twice, in general and toward its entity, in one pass.

    Adds ``general_sentiment``, ``general_score``, ``entity_sentiment`` and ``entity_score``.
    The two scorings are chains of their own: a failed request of one leaves the other as
    it is. Errors are kept as ``inference_error`` unless the policy fails the job.
    """
    columns = {"text": "text", "entity": "entity"}
    policy = policy or InferencePolicy()
    prompted, calls = deal_out(df, policy, key_columns), []
    for chain, words in (("general", template), ("entity", entity_template)):
        prompted = prompted.withColumn(f"_{chain}_prompt", render(words, columns, null_text))
        calls += [
            ModelCall(f"{chain}_classify", GENERATE, prompt_column=f"_{chain}_prompt", chain=chain),
            ModelCall(f"{chain}_extract", EXTRACT, template=extraction_template, declaration=SENTIMENT, prefix=f"{chain}_", chain=chain),
        ]
    scored = run_model_calls(prompted, calls, client_factory, policy, key_columns, None, None, None)
    label = {f"{c}_sentiment": F.coalesce(f"{c}_sentiment", F.lit(INFERENCE_ERROR)) for c in ("general", "entity")}
    return scored.withColumns(label).drop("_general_prompt", "_entity_prompt")


def score_entity_sentiment(
    df: DataFrame,
    client_factory: Callable[[], ModelClient],
    policy: InferencePolicy | None = None,
    template: str = ENTITY_TEMPLATE,
    entity: str = "entity",
    **kwargs,
) -> DataFrame:
    """Sentiment toward each row's own entity; by default any failed request fails the job."""
    policy = policy or InferencePolicy(on_error=FAIL)
    return score_sentiment(df, client_factory, policy, template=template, target=entity, **kwargs)
