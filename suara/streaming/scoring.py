"""Score posts as they arrive: each new candidate once, appended as JSON Lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from suara.functions.prompts import EXTRACTION_TEMPLATE, GENERAL_TEMPLATE
from suara.inference.client import ModelClient
from suara.inference.policy import InferencePolicy
from suara.inference.sentiment import score_sentiment
from suara.schemas import SCORED_COLUMNS
from suara.sinks.fs import Files
from suara.streaming.candidates import new_candidates

BATCH = "batch"


def stream_scores(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    client_factory: Callable[[], ModelClient],
    policy: InferencePolicy | None = None,
    template: str = GENERAL_TEMPLATE,
    extraction_template: str = EXTRACTION_TEMPLATE,
    require_mention: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score each batch's new candidates and append them under ``output/batch=<id>``.

    Deduplication state sends every candidate to the model once, when first seen.
    A batch is marked in ``output/_batches`` once it is written. A marked batch is skipped when
    replayed after a restart, so its candidates are never scored or written twice; what a
    stopped one left is replaced, even where a store shows folders before they are complete.
    """
    policy = policy or InferencePolicy()
    files = Files(stream.sparkSession)

    def score_batch(candidates: DataFrame, batch_id: int) -> None:
        mark = f"{output}/_batches/{batch_id}"
        if files.exists(mark):
            # Replayed after a restart: run the batch without the model so the
            # deduplication state still commits this batch.
            candidates.write.format("noop").mode("overwrite").save()
            return
        scored = score_sentiment(
            candidates, client_factory, policy,
            template=template, extraction_template=extraction_template,
        )
        (
            scored.select(*SCORED_COLUMNS, F.lit(batch_id).alias(BATCH))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("ignoreNullFields", "false")
            .partitionBy(BATCH)
            .json(output)
        )
        files.write_text(mark, "")

    writer = (
        new_candidates(stream, require_mention)
        .writeStream.outputMode("append")
        .foreachBatch(score_batch)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
