"""How a scoring run treats errors, retries, throttling, batching and concurrency."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from suara.inference.timing import Timing

KEEP = "keep"
FAIL = "fail"


@dataclass(frozen=True)
class InferencePolicy:
    """Settings of a scoring run; the defaults are those of the production job.

    on_error
        ``"keep"``: a request that still fails after its retries marks its row
        (``inference_error``, null score) and the row stays. ``"fail"``: log the row
        and fail the job.
    retries, backoff_*
        Each rate-limited or server-failed request is retried on its own, up to
        ``retries`` times, waiting ``backoff_initial * backoff_multiplier ** n``
        seconds (capped at ``backoff_max``, shortened by up to ``jitter``).
    throttle_delay, throttle_window, overload_ratio
        The adaptive throttle (see :mod:`suara.inference.throttle`).
    min_batch, max_batch
        Rows are scored in batches of at most ``max_batch``; only a partition's
        last batch may be shorter than ``min_batch``.
    partitions
        Number of scoring tasks; with one request in flight per task this caps
        the concurrent requests. None keeps the input partitioning.
    concurrency
        Requests in flight per task, from a thread pool. One keeps them sequential.
    temperature, request_options
        Sent with every request; ``request_options`` carries e.g. safety settings.
    timing
        Clock, sleep and random source, replaceable in tests.
    """

    on_error: str = KEEP
    retries: int = 5
    backoff_initial: float = 1.0
    backoff_multiplier: float = 2.0
    backoff_max: float = 60.0
    jitter: float = 0.5
    throttle_delay: float = 5.0
    throttle_window: float = 60.0
    overload_ratio: float = 2.0
    min_batch: int = 50
    max_batch: int = 1000
    partitions: int | None = None
    concurrency: int = 1
    temperature: float = 0.2
    request_options: Mapping[str, Any] = field(default_factory=dict)
    timing: Timing | None = None

    def __post_init__(self) -> None:
        if self.on_error not in (KEEP, FAIL):
            raise ValueError(f"on_error must be {KEEP!r} or {FAIL!r}")
        if not 1 <= self.min_batch <= self.max_batch:
            raise ValueError("batch bounds must satisfy 1 <= min_batch <= max_batch")
        if self.retries < 0 or self.concurrency < 1:
            raise ValueError("retries must be >= 0 and concurrency >= 1")

    def backoff(self, attempt: int, random_value: float) -> float:
        """Delay before retry number ``attempt + 1``."""
        base = min(self.backoff_max, self.backoff_initial * self.backoff_multiplier**attempt)
        return base * (1.0 - self.jitter * random_value)
