"""Re-score rows marked inference_error, in rounds, merging each round back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suara.schemas import INFERENCE_ERROR, SCORE_COLUMNS


def rescore_failed(
    scored: DataFrame,
    rescore: Callable[[DataFrame], DataFrame],
    rounds: int,
) -> DataFrame:
    """Send only the ``inference_error`` rows through ``rescore``, up to ``rounds`` times.

    ``rescore`` receives the failed rows without their score columns and returns them
    scored. Where ``scored`` has the counters ``_inference``, they go along, so attempts are
    counted across rounds. Each round's result is checkpointed (to the session's checkpoint folder),
    so later rounds and actions never repeat earlier model calls. Stops early once
    no row is marked.
    """
    is_error = F.col("sentiment") == F.lit(INFERENCE_ERROR)
    current = scored.checkpoint()
    for _ in range(rounds):
        failed = current.where(is_error)
        if failed.isEmpty():
            break
        kept = current.where(~is_error | F.col("sentiment").isNull())
        redone = rescore(failed.drop(*SCORE_COLUMNS)).select(*current.columns)
        current = kept.unionByName(redone).checkpoint()
    return current
