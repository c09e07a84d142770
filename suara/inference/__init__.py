"""Model calls from Spark executors: clients, policy, retries, throttling, scoring."""

from suara.inference.client import (
    SAFETY_OFF,
    BlockedError,
    Declaration,
    ModelCallFailed,
    ModelClient,
    ModelError,
    PermanentError,
    RateLimitError,
    Request,
    ServerError,
)
from suara.inference.policy import FAIL, KEEP, InferencePolicy
from suara.inference.runner import ModelCall, run_model_calls
from suara.inference.sentiment import (
    SENTIMENT,
    SENTIMENT_FIELDS,
    compare_sentiment,
    extract_structured,
    generate_text,
    render_extraction_prompt,
    render_prompt,
    score_entity_sentiment,
    score_sentiment,
    with_field_defaults,
)
from suara.inference.timing import RecordingTiming, Timing

__all__ = [
    "FAIL",
    "KEEP",
    "SAFETY_OFF",
    "SENTIMENT",
    "SENTIMENT_FIELDS",
    "BlockedError",
    "Declaration",
    "InferencePolicy",
    "ModelCall",
    "ModelCallFailed",
    "ModelClient",
    "ModelError",
    "PermanentError",
    "RateLimitError",
    "RecordingTiming",
    "Request",
    "ServerError",
    "Timing",
    "compare_sentiment",
    "extract_structured",
    "generate_text",
    "render_extraction_prompt",
    "render_prompt",
    "run_model_calls",
    "score_entity_sentiment",
    "score_sentiment",
    "with_field_defaults",
]
